"""Review workload and label-level resolution: where the waiting comes from.

Both are grouped aggregates over the staged reviews and the issue fact. The
per-reviewer counts first fold reviews to one row per (reviewer, month, PR)
so the distinct-PR count is a plain count after a partially aggregated
shuffle; the first reviewer of each PR is a ``min`` over an ordered struct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.config import DEFAULTS, Settings
from devpulse.functions import days_between, hours_between, period_start, size_bucket, to_local
from devpulse.operators import blocks as B
from devpulse.operators import kpis
from devpulse.operators.kpis import since_kpi_start


def reviewer_load(stg_reviews: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per human reviewer and local month of submission: reviews, PRs, first reviews.

    ``first_reviews`` counts the PRs whose earliest human review (ties broken
    by reviewer key) is this reviewer's, in the month of that review.
    ``reviewer_login`` is the login on the reviewer's latest review that month.
    """
    human = stg_reviews.filter(
        (F.col("reviewer_type") == settings.human_type)
        & F.col("submitted_at").isNotNull()
        & F.col("reviewer_contributor_key").isNotNull()
    ).select(
        "review_id",
        F.col("reviewer_contributor_key").alias("reviewer_key"),
        "reviewer_login",
        "pr_number",
        "submitted_at",
        period_start(to_local("submitted_at", settings), "month").alias("review_month"),
    ).distinct()  # a review loaded twice counts once
    per_pr = human.groupBy("reviewer_key", "review_month", "pr_number").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.struct("submitted_at", "reviewer_login")).alias("last"),
    )
    per_month = per_pr.groupBy("reviewer_key", "review_month").agg(
        F.sum("n").alias("review_count"),
        F.count(F.lit(1)).alias("prs_reviewed"),
        F.max("last").alias("last"),
    )
    first = (
        human.groupBy("pr_number")
        .agg(F.min(F.struct("submitted_at", "reviewer_key", "review_month")).alias("f"))
        .groupBy(F.col("f.reviewer_key").alias("reviewer_key"), F.col("f.review_month").alias("review_month"))
        .agg(F.count(F.lit(1)).alias("first_reviews"))
    )
    return (
        per_month.join(first, ["reviewer_key", "review_month"], "left")
        .select(
            "review_month",
            F.col("reviewer_key").alias("reviewer_contributor_key"),
            F.col("last.reviewer_login").alias("reviewer_login"),
            F.col("review_count").cast("bigint"),
            F.col("prs_reviewed").cast("bigint"),
            F.coalesce(F.col("first_reviews"), F.lit(0)).cast("bigint").alias("first_reviews"),
        )
        .orderBy(F.col("review_month").desc(), F.col("review_count").desc(), "reviewer_contributor_key")
    )


def issue_label_resolution(fct_issues: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per issue label since the KPI start: open and resolved counts, close times.

    Resolved issues are those with a close time and non-negative hours; the
    median is exact and the share counts local days up to the fix target.
    """
    rows = since_kpi_start(fct_issues, settings).select(
        F.explode("label_names").alias("label"), "is_open", "is_resolved", "hours_to_close",
        "days_to_close",
    )
    resolved = F.col("is_resolved") & (F.col("hours_to_close") >= 0)
    hours = F.when(resolved, F.col("hours_to_close"))
    return (
        rows.groupBy("label")
        .agg(
            F.count(F.lit(1)).alias("issue_count"),
            F.count_if(F.col("is_open")).cast("bigint").alias("open_count"),
            F.count_if(resolved).cast("bigint").alias("resolved_count"),
            F.median(hours).cast("double").alias("median_hours_to_close"),
            F.try_divide(
                F.count_if(resolved & (F.col("days_to_close") <= settings.fix_target_days)),
                F.count_if(resolved),
            ).cast("double").alias("pct_closed_within_7d"),
        )
        .orderBy(F.col("issue_count").desc(), "label")
    )


def pr_review_rounds(stg_reviews: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per PR with a submitted human review: change requests before approval.

    ``first_approval_at`` is the earliest human ``APPROVED`` review;
    ``changes_requested_before_approval`` counts human ``CHANGES_REQUESTED``
    reviews submitted strictly before it (all of them when there is no
    approval); ``hours_to_approval`` counts clock-hour boundaries from the
    first human review to the first approval. A review loaded
    twice counts once.
    """
    human = stg_reviews.filter(
        (F.col("reviewer_type") == settings.human_type) & F.col("submitted_at").isNotNull()
    ).select("review_id", "pr_number", "submitted_at", "review_state").distinct()
    state = F.col("review_state")
    approvals = human.filter(state == F.lit("APPROVED")).groupBy("pr_number").agg(F.min("submitted_at").alias("fa"))
    rows = human.join(approvals, "pr_number", "left")
    changes = state == F.lit("CHANGES_REQUESTED")
    before = changes & (F.col("fa").isNull() | (F.col("submitted_at") < F.col("fa")))
    agg = rows.groupBy("pr_number").agg(
        F.count(F.lit(1)).alias("human_reviews"),
        F.count_if(changes).cast("bigint").alias("changes_requested"),
        F.count_if(before).cast("bigint").alias("changes_requested_before_approval"),
        F.min("submitted_at").alias("first_review_at"),
        F.min("fa").alias("first_approval_at"),
    )
    return agg.select(
        "pr_number",
        "human_reviews",
        "changes_requested",
        "changes_requested_before_approval",
        "first_review_at",
        "first_approval_at",
        hours_between("first_review_at", "first_approval_at").alias("hours_to_approval"),
    ).orderBy("pr_number")


def review_to_merge_lag(
    stg_prs: DataFrame, stg_reviews: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Monthly hours from the first human approval to the merge, by PR size.

    Population: human, non-draft merged PRs with a human ``APPROVED`` review,
    created (local date) on or after the KPI start; repeated PR rows count
    each time, as in the KPIs. ``median_lag_hours`` counts clock-hour
    boundaries from the first approval to the merge (negative when merged
    before approval); ``pct_merged_within_24h`` is the share with a lag of at
    most 24. The approval time per PR is one partially aggregated ``min``.
    """
    approvals = (
        stg_reviews.filter(
            (F.col("reviewer_type") == settings.human_type)
            & (F.col("review_state") == F.lit("APPROVED"))
            & F.col("submitted_at").isNotNull()
        )
        .groupBy("pr_number")
        .agg(F.min("submitted_at").alias("first_approval_at"))
    )
    prs = B.filter_human_authors(B.filter_non_draft(stg_prs), "author_type", settings).filter(
        F.col("is_merged")
    )
    local_created = to_local("created_at", settings)
    rows = (
        prs.join(approvals, "pr_number")
        .filter(F.to_date(local_created) >= F.lit(settings.kpi_start))
        .select(
            period_start(local_created, "month").alias("creation_month"),
            size_bucket(B.total_changes("additions_count", "deletions_count"), settings).alias("pr_size"),
            hours_between("first_approval_at", "merged_at").alias("lag"),
        )
    )
    agg = rows.groupBy("creation_month", "pr_size").agg(
        B.grouped_count().alias("merged_pr_count"),
        B.grouped_median("lag").alias("median_lag_hours"),
        B.share_within("lag", settings.review_target_hours).alias("pct_merged_within_24h"),
    )
    return kpis.sort_by_size(agg, "creation_month")


AGE_BUCKETS = ((7, "up_to_7_days"), (30, "up_to_30_days"), (90, "up_to_90_days"))


def stale_open_prs(stg_prs: DataFrame, as_of, settings: Settings = DEFAULTS) -> DataFrame:
    """Open human PRs at ``as_of`` by age bucket and size: the review backlog.

    Each PR counts once, in its newest version (greatest ``updated_at``); it
    is open when that version has no close time and was created by ``as_of``.
    Age is local midnights crossed from creation to ``as_of``.
    """
    newest = B.latest_per_key(
        B.filter_human_authors(stg_prs, "author_type", settings),
        "pr_id",
        [F.col("updated_at"), F.col("created_at")],
        ["created_at", "closed_at", "additions_count", "deletions_count", "is_draft"],
    )
    newest = B.filter_non_draft(newest)  # a PR that went back to draft is not open for review
    at = F.lit(as_of).cast("timestamp")
    age = days_between("created_at", at, settings)
    bucket = F.when(age <= AGE_BUCKETS[0][0], F.lit(AGE_BUCKETS[0][1]))
    for limit, name in AGE_BUCKETS[1:]:
        bucket = bucket.when(age <= limit, F.lit(name))
    bucket = bucket.otherwise(F.lit(f"over_{AGE_BUCKETS[-1][0]}_days"))
    rows = newest.filter(F.col("closed_at").isNull() & (F.col("created_at") <= at)).select(
        bucket.alias("age_bucket"),
        size_bucket(B.total_changes("additions_count", "deletions_count"), settings).alias("pr_size"),
        age.alias("age_days"),
    )
    order = [n for _, n in AGE_BUCKETS] + [f"over_{AGE_BUCKETS[-1][0]}_days"]
    return (
        rows.groupBy("age_bucket", "pr_size")
        .agg(
            B.grouped_count().alias("open_pr_count"),
            B.grouped_median("age_days").alias("median_age_days"),
        )
        .orderBy(
            F.array_position(F.lit(order), F.col("age_bucket")),
            F.array_position(F.lit(list(kpis.SIZE_ORDER)), F.col("pr_size")),
        )
    )
