"""Where time goes and whether work piles up: responses, phases, backlog, retention.

A PR or issue can be stored in several versions. The reports here count each
once, in its newest version, picked by a partially aggregated ``max``. Every
window runs over rows that are already folded to days, weeks or months, or
within one PR.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devpulse import schemas
from devpulse.config import DEFAULTS, Settings
from devpulse.functions import (
    contributor_key,
    days_between,
    has_label,
    hours_between,
    parse_once,
    period_start,
    to_bigint,
    to_instant,
    to_local,
)
from devpulse.operators import blocks as B
from devpulse.operators.facts import completed, review_summary

MICROS_PER_HOUR = 3_600_000_000


def newest(versions: DataFrame, key: str, *carry: str) -> DataFrame:
    """Newest version per key: latest update, then greatest payload text."""
    return B.latest_per_key(versions, key, [F.col("updated_at"), F.col("payload")], list(carry))


def _account_key(account: str) -> Column:
    return contributor_key(to_bigint(f"{account}.id"), f"{account}.login", f"{account}.email")


def issue_first_response(
    issue_versions: DataFrame, issue_comments: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Per human-authored issue, the first comment by another person and the hours until it.

    Comments of bots, deleted accounts and the author give no response; an
    issue without one keeps its row with NULLs. Comments are folded to one row
    per thread and person before the join, so a long thread stays small.
    """
    issues = B.filter_human_authors(
        newest(
            issue_versions, "issue_id", "issue_number", "created_at", "author_type", "author_contributor_key"
        ),
        "author_type",
        settings,
    )
    comments = parse_once(issue_comments, "payload", schemas.COMMENT, "issue_number")
    people = (
        comments.filter(F.col("j.user.type") == settings.human_type)
        .select(
            F.col("issue_number").alias("thread"),
            _account_key("j.user").alias("person"),
            to_instant("j.created_at").alias("at"),
        )
        .filter(F.col("person").isNotNull())
        .groupBy("thread", "person")
        .agg(F.min("at").alias("at"))
    )
    by_another = (F.col("thread") == F.col("issue_number").cast("bigint")) & ~F.col("person").eqNullSafe(
        F.col("author_contributor_key")
    )
    return (
        issues.join(people, by_another, "left")
        .groupBy("issue_id", "issue_number", "created_at")
        .agg(F.min("at").alias("first_response_at"))
        .withColumn("hours_to_first_response", hours_between("created_at", "first_response_at"))
    )


def timeline_events(pr_timeline: DataFrame) -> DataFrame:
    """Each timeline event once, typed; of two copies the greatest payload text counts."""
    once = pr_timeline.groupBy("event_id").agg(F.max(F.struct("payload", "pr_number")).alias("e"))
    j = parse_once(
        once.select("event_id", "e.payload", "e.pr_number"),
        "payload", schemas.TIMELINE_EVENT, "event_id", "pr_number",
    )
    return j.select(
        "event_id",
        "pr_number",
        F.col("j.event").alias("event"),
        to_instant("j.created_at").alias("event_at"),
        F.col("j.requested_reviewer.type").alias("reviewer_type"),
        _account_key("j.requested_reviewer").alias("reviewer_key"),
    )


def _draft_spans(events: DataFrame) -> DataFrame:
    """Spans in which a PR was a draft, in microseconds; NULL marks an open end.

    A PR whose first change is to ready was a draft before it.
    """
    at = F.unix_micros("event_at")
    order = Window.partitionBy("pr_number").orderBy("event_at", "event_id")
    to_draft = F.col("event") == F.lit("convert_to_draft")
    changes = (
        events.filter(F.col("event").isin("convert_to_draft", "ready_for_review") & F.col("event_at").isNotNull())
        .withColumn("following", F.lead(at).over(order))
        .withColumn("number", F.row_number().over(order))
    )
    return changes.filter(to_draft | (F.col("number") == 1)).select(
        F.col("pr_number").alias("draft_pr"),
        F.when(to_draft, at).alias("draft_from"),
        F.when(to_draft, F.col("following")).otherwise(at).alias("draft_to"),
    )


def cycle_time_phases(
    pr_versions: DataFrame, stg_reviews: DataFrame, pr_timeline: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Per merged human PR, hours as a draft, ready but unreviewed, and ready after the first human review.

    The three parts are elapsed time and add up to the span from creation to
    merge. Population: PRs with a positive cycle time, as in the KPI.
    """
    prs = newest(pr_versions, "pr_id", "pr_number", "author_type", "is_draft", "created_at", "merged_at")
    prs = B.filter_human_authors(B.filter_non_draft(prs), "author_type", settings).filter(
        hours_between("created_at", "merged_at") > 0
    )
    start, end = F.unix_micros("created_at"), F.unix_micros("merged_at")
    reviewed_at = F.coalesce(F.unix_micros("first_user_review_at"), end)
    spans = prs.join(review_summary(stg_reviews, settings), "pr_number", "left").select(
        "pr_id",
        "pr_number",
        start.alias("start"),
        F.least(F.greatest(reviewed_at, start), end).alias("review"),
        end.alias("end"),
    )

    def drafted(a: str, b: str) -> Column:
        """Draft time between two points of the PR's span."""
        overlap = F.least(F.coalesce("draft_to", b), b) - F.greatest(F.coalesce("draft_from", a), a)
        return F.coalesce(F.sum(F.when(F.col("draft_pr").isNotNull(), F.greatest(overlap, F.lit(0)))), F.lit(0))

    parts = (
        spans.join(_draft_spans(timeline_events(pr_timeline)), F.col("pr_number") == F.col("draft_pr"), "left")
        .groupBy("pr_id", "pr_number", "start", "review", "end")
        .agg(drafted("start", "review").alias("before"), drafted("review", "end").alias("after"))
    )
    return parts.select(
        "pr_id",
        "pr_number",
        ((F.col("before") + F.col("after")) / MICROS_PER_HOUR).alias("draft_hours"),
        ((F.col("review") - F.col("start") - F.col("before")) / MICROS_PER_HOUR).alias("waiting_hours"),
        ((F.col("end") - F.col("review") - F.col("after")) / MICROS_PER_HOUR).alias("reviewed_hours"),
    )


def review_request_response(
    pr_timeline: DataFrame, stg_reviews: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Per review request to a person, that person's next review of the PR and the outcome.

    Requests, reviews and withdrawn requests of one PR and person are put on
    one time line and each request looks ahead on it, so no request is joined
    with every review.
    """
    events = timeline_events(pr_timeline)
    asked = (F.col("event") == F.lit("review_requested")) & (F.col("reviewer_type") == settings.human_type)
    withdrawn = (
        (F.col("event") == F.lit("review_request_removed"))
        & F.col("reviewer_key").isNotNull()
        & F.col("event_at").isNotNull()
    )
    requests = events.filter(asked | withdrawn).select(
        F.when(asked, F.col("event_id")).alias("event_id"),
        "pr_number",
        "reviewer_key",
        F.col("event_at").alias("at"),
        F.when(withdrawn, F.col("event_at")).alias("removed"),
        F.lit(None).cast("timestamp").alias("reviewed"),
    )
    reviews = stg_reviews.filter(
        F.col("reviewer_contributor_key").isNotNull() & F.col("submitted_at").isNotNull()
    ).select(
        F.lit(None).cast("bigint").alias("event_id"),
        F.col("pr_number").cast("bigint").alias("pr_number"),
        F.col("reviewer_contributor_key").alias("reviewer_key"),
        F.col("submitted_at").alias("at"),
        F.lit(None).cast("timestamp").alias("removed"),
        F.col("submitted_at").alias("reviewed"),
    )
    # From the latest time back to the row's own, rows of equal time included.
    ahead = (
        Window.partitionBy("pr_number", "reviewer_key")
        .orderBy(F.col("at").desc())
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    timed = F.col("at").isNotNull()
    return (
        requests.unionByName(reviews)
        .withColumn("reviewed_at", F.when(timed, F.min("reviewed").over(ahead)))
        .withColumn("removed_at", F.when(timed, F.min("removed").over(ahead)))
        .filter(F.col("event_id").isNotNull())
        .select(
            "event_id",
            "pr_number",
            "reviewer_key",
            F.col("at").alias("requested_at"),
            "reviewed_at",
            hours_between("at", "reviewed_at").alias("hours_to_review"),
            F.when(F.col("reviewed_at").isNotNull(), "reviewed")
            .when(F.col("removed_at").isNotNull(), "removed")
            .otherwise("unanswered")
            .alias("outcome"),
        )
    )


ITEM_TYPES = ("pull_request", "bug", "other_issue")


def weekly_backlog(pr_versions: DataFrame, issue_versions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per local week and item type: items opened, closed and open at the week's end.

    Every week from that of the KPI start to the last one with activity has a
    row. Earlier activity only adds to the opening balance.
    """
    prs = B.filter_non_draft(
        newest(pr_versions, "pr_id", "author_type", "is_draft", "created_at", "closed_at")
    ).withColumn("item_type", F.lit("pull_request"))
    issues = newest(issue_versions, "issue_id", "author_type", "label_names", "created_at", "closed_at").withColumn(
        "item_type", F.when(has_label("label_names", settings.bug_label), "bug").otherwise("other_issue")
    )
    columns = ["item_type", "author_type", "created_at", "closed_at"]
    items = B.filter_human_authors(
        prs.select(columns).unionByName(issues.select(columns)), "author_type", settings
    ).filter(F.col("created_at").isNotNull())

    first = settings.kpi_start - dt.timedelta(days=settings.kpi_start.weekday())
    before = F.lit(first - dt.timedelta(days=7))

    def change(at: str, opened: int) -> Column:
        week = period_start(to_local(at, settings), "week")
        return F.struct(
            F.when(F.col(at).isNotNull(), F.greatest(week, before)).alias("week"),
            F.lit(opened).alias("opened"),
            F.lit(1 - opened).alias("closed"),
        )

    changes = items.select("item_type", F.inline(F.array(change("created_at", 1), change("closed_at", 0))))
    # One row that counts nothing, so that the weeks start at the first one whatever happened in it.
    opening = items.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("item_type"), before.alias("week"), F.lit(0).alias("opened"), F.lit(0).alias("closed")
    )
    sums = [
        F.coalesce(F.sum(F.when(F.col("item_type") == t, F.col(c))), F.lit(0)).alias(f"{t}_{c}")
        for t in ITEM_TYPES
        for c in ("opened", "closed")
    ]
    weeks = changes.filter(F.col("week").isNotNull()).unionByName(opening).groupBy("week").agg(*sums)
    by_week = Window.orderBy("week")  # one row a week: small whatever the history holds
    following = F.coalesce(F.date_sub(F.lead("week").over(by_week), 7), F.col("week"))
    balances = [
        F.sum(F.col(f"{t}_opened") - F.col(f"{t}_closed")).over(by_week).alias(f"{t}_open") for t in ITEM_TYPES
    ]
    filled = weeks.select("*", following.alias("until"), *balances).select(
        "*", F.explode(F.expr("sequence(week, until, interval 7 days)")).alias("week_start")
    )
    active = F.col("week_start") == F.col("week")
    rows = F.array(*[
        F.struct(
            F.lit(t).alias("item_type"),
            F.when(active, F.col(f"{t}_opened")).otherwise(0).alias("opened"),
            F.when(active, F.col(f"{t}_closed")).otherwise(0).alias("closed"),
            F.col(f"{t}_open").alias("open_at_end"),
        )
        for t in ITEM_TYPES
    ])
    return filled.filter(F.col("week_start") >= F.lit(first)).select("week_start", F.inline(rows))


def contributor_retention(activity: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per month of first contribution, how many people were active in each later month.

    Activity folds to the set of months per person inside each task, so a
    maintainer with a large share of all rows costs one small set.
    """
    people = (
        B.filter_human_authors(activity, "contributor_type", settings)
        .filter(F.col("contributor_key").isNotNull() & F.col("activity_at").isNotNull())
        .select("contributor_key", period_start(to_local("activity_at", settings), "month").alias("month"))
        .groupBy("contributor_key")
        .agg(F.collect_set("month").alias("months"))
        .select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    )
    counts = people.groupBy(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since")
    ).agg(F.count(F.lit(1)).alias("active_contributors"))
    # All members are active in the first month, so the greatest count is the cohort's size.
    size = F.max("active_contributors").over(Window.partitionBy("cohort_month"))
    return counts.select(
        "cohort_month",
        "months_since",
        size.alias("cohort_size"),
        "active_contributors",
        (F.col("active_contributors") / size).alias("retention"),
    )


def bug_survival_curve(issue_versions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per creation quarter, the share of bugs still open after each number of days (Kaplan-Meier).

    Bugs that are still open count as watched until they were extracted, so
    slow fixes are not left out. Days are local midnights crossed.
    """
    issues = newest(
        issue_versions, "issue_id",
        "author_type", "created_at", "closed_at", "issue_state", "state_reason", "label_names", "_extracted_at",
    )
    created = to_local("created_at", settings)
    closed = F.col("closed_at").isNotNull()
    watched = days_between("created_at", F.coalesce("closed_at", "_extracted_at"), settings)
    days = (
        B.filter_human_authors(issues, "author_type", settings)
        .filter(F.to_date(created) >= F.lit(settings.kpi_start))
        .filter(has_label("label_names", settings.bug_label) & (completed() | ~closed))
        .groupBy(
            period_start(created, "quarter").alias("creation_quarter"),
            F.greatest(watched, F.lit(0)).cast("bigint").alias("duration_days"),
        )
        .agg(F.count_if(closed).alias("closed_bugs"), F.count(F.lit(1)).alias("bugs"))
    )
    quarter = Window.partitionBy("creation_quarter")
    at_risk = F.sum("bugs").over(quarter.orderBy(F.col("duration_days").desc()))
    share = F.product(1 - F.col("closed_bugs") / F.col("at_risk")).over(quarter.orderBy("duration_days"))
    return (
        days.withColumn("at_risk", at_risk)
        .filter(F.col("closed_bugs") > 0)
        .select("creation_quarter", "duration_days", "closed_bugs", "at_risk", share.alias("share_open"))
    )
