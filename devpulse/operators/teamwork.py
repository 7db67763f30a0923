"""Who waits for whom and who works with whom, and how figures of recent months still change.

Each PR counts once, in its newest version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.config import DEFAULTS, Settings
from devpulse.functions import hours_between, period_start, to_local
from devpulse.operators import blocks as B
from devpulse.operators.flow import newest, timeline_events

DECISIONS = ("APPROVED", "CHANGES_REQUESTED", "DISMISSED")


def _human_prs(pr_versions: DataFrame, settings: Settings, *carry: str) -> DataFrame:
    prs = newest(pr_versions, "pr_id", "author_type", "is_draft", *carry)
    return B.filter_human_authors(B.filter_non_draft(prs), "author_type", settings)


def _human_reviews(stg_reviews: DataFrame, settings: Settings) -> DataFrame:
    """Reviews with a time by people who are known."""
    return B.filter_human_authors(stg_reviews, "reviewer_type", settings).filter(
        F.col("submitted_at").isNotNull() & F.col("reviewer_contributor_key").isNotNull()
    )


def open_pr_next_step(
    pr_versions: DataFrame, review_versions: DataFrame, pr_timeline: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Per open human PR, whether it waits for a review, its author or the merge, and since when.

    A reviewer's last decision stands until it is dismissed or they are asked again. A standing
    change request comes before any approval. Reviews and requests are folded to one row per
    PR and person before they meet.
    """
    prs = _human_prs(pr_versions, settings, "pr_number", "created_at", "closed_at", "author_contributor_key").filter("closed_at is null")
    person = ["pr_number", "reviewer_key"]
    reviews = _human_reviews(review_versions, settings).filter(F.col("review_state").isin(*DECISIONS))
    last = F.max(F.struct("submitted_at", "review_id", "payload", "review_state")).alias("last")
    decisions = reviews.groupBy("pr_number", F.col("reviewer_contributor_key").alias("reviewer_key")).agg(last)
    asked = (
        timeline_events(pr_timeline)
        .filter(F.col("event") == F.lit("review_requested"))
        .groupBy(F.col("pr_number").cast("int").alias("pr_number"), "reviewer_key")
        .agg(F.max("event_at").alias("asked_at"))
    )
    standing = (
        decisions.join(asked, person, "left")
        .filter(F.col("asked_at").isNull() | (F.col("asked_at") <= F.col("last.submitted_at")))
        .select("pr_number", "reviewer_key", F.col("last.review_state").alias("decision"), F.col("last.submitted_at").alias("decided_at"))
    )
    requested = asked.groupBy("pr_number").agg(F.max("asked_at").alias("requested_at"))

    def since(decision: str) -> Column:
        by_another = ~F.col("reviewer_key").eqNullSafe(F.col("author_contributor_key"))
        return F.max(F.when(by_another & (F.col("decision") == decision), F.col("decided_at")))

    steps = prs.join(standing, "pr_number", "left").groupBy("pr_id", "pr_number", "created_at").agg(
        since("CHANGES_REQUESTED").alias("revise"), since("APPROVED").alias("merge")
    )
    return steps.join(requested, "pr_number", "left").select(
        "pr_id",
        "pr_number",
        F.when(F.col("revise").isNotNull(), "revise").when(F.col("merge").isNotNull(), "merge").otherwise("review").alias("next_step"),
        F.coalesce("revise", "merge", "requested_at", "created_at").alias("since"),
    )


def review_partners(pr_versions: DataFrame, stg_reviews: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per author and reviewer, how many PRs were reviewed, their share of the author's, and how many in return.

    Reviews fold to one row per PR and person, so a long discussion counts once.
    """
    prs = _human_prs(pr_versions, settings, "pr_number", "author_contributor_key").filter("author_contributor_key is not null")
    people = _human_reviews(stg_reviews, settings).select("pr_number", F.col("reviewer_contributor_key").alias("reviewer_key")).distinct()
    reviewed = prs.join(people, "pr_number").filter("reviewer_key != author_contributor_key").select(
        "pr_id", F.col("author_contributor_key").alias("author_key"), "reviewer_key"
    )
    pairs = reviewed.groupBy("author_key", "reviewer_key").agg(B.grouped_count().alias("reviewed_prs"))
    authors = reviewed.select("author_key", "pr_id").distinct().groupBy("author_key").agg(B.grouped_count().alias("prs"))
    back = pairs.select(
        F.col("author_key").alias("reviewer_key"), F.col("reviewer_key").alias("author_key"), F.col("reviewed_prs").alias("returned")
    )
    return pairs.join(authors, "author_key").join(back, ["author_key", "reviewer_key"], "left").select(
        "author_key",
        "reviewer_key",
        "reviewed_prs",
        (F.col("reviewed_prs") / F.col("prs")).alias("share_of_author"),
        F.coalesce("returned", F.lit(0)).cast("bigint").alias("returned_prs"),
    )


def cycle_time_revisions(pr_versions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Each month's median cycle time as it stood at the end of every later month.

    PRs fold to a count per month of creation, month of merge and cycle time first. Only these
    counts are repeated for the later months.
    """
    created = to_local("created_at", settings)
    prs = _human_prs(pr_versions, settings, "created_at", "merged_at").filter(F.to_date(created) >= F.lit(settings.kpi_start))
    folded = prs.groupBy(
        period_start(created, "month").alias("creation_month"),
        period_start(to_local("merged_at", settings), "month").alias("merge_month"),
        hours_between("created_at", "merged_at").alias("hours"),
    ).agg(B.grouped_count().alias("n"))
    last = folded.select(F.max(F.greatest("creation_month", "merge_month"))).scalar()
    months = folded.withColumn("last", last).select(
        "*", F.explode(F.expr("sequence(creation_month, last, interval 1 month)")).alias("as_of_month")
    )
    merged = (F.col("hours") > 0) & (F.col("merge_month") <= F.col("as_of_month"))
    return months.groupBy("creation_month", "as_of_month").agg(
        F.sum("n").alias("opened_pr_count"),
        F.coalesce(F.sum(F.when(merged, F.col("n"))), F.lit(0)).alias("merged_pr_count"),
        F.percentile(F.when(merged, F.col("hours")), 0.5, F.col("n")).alias("median_cycle_time_hours"),
    )
