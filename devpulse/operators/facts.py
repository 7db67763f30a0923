"""Lifecycle facts: the PR fact with its review summary, and the issue fact.

Durations are computed on instants; wall-clock (reporting zone) times are
produced for output only, so no duration depends on the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.config import DEFAULTS, Settings
from devpulse.operators import blocks as B
from devpulse.functions import (
    days_between,
    has_label,
    hours_between,
    resolution_bucket,
    size_bucket,
    to_local,
)


def review_summary(stg_reviews: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per PR number: first human review, first bot review, count of all reviews.

    Every state counts, as do self-reviews and repeated rows; a review without
    a submission time adds to the count only. A plain hash aggregate with a
    map-side partial step, so a PR with many reviews costs one buffer row.
    """
    t = F.col("reviewer_type")
    return stg_reviews.groupBy("pr_number").agg(
        F.min(F.when(t == settings.human_type, F.col("submitted_at"))).alias(
            "first_user_review_at"
        ),
        F.min(F.when(t == settings.bot_type, F.col("submitted_at"))).alias(
            "first_bot_review_at"
        ),
        F.count(F.lit(1)).alias("total_review_count"),
    )


def fct_pull_requests(
    stg_prs: DataFrame, stg_reviews: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Human, non-draft PRs with local times, review summary, durations and size.

    ``cycle_time_hours`` and ``cycle_time_days`` exist for merged PRs only;
    ``time_to_first_review_hours`` when a human review exists. Hours count
    clock-hour boundaries crossed; days count local midnights.
    """
    prs = B.filter_human_authors(B.filter_non_draft(stg_prs), "author_type", settings)
    summary = review_summary(stg_reviews, settings)
    j = prs.join(summary, "pr_number", "left")
    total = B.total_changes("additions_count", "deletions_count")
    merged = F.col("is_merged")
    return j.select(
        "pr_id",
        "pr_number",
        "pr_title",
        "pr_state",
        "source_branch",
        "target_branch",
        "author_contributor_key",
        "author_login",
        "author_type",
        "author_id",
        "comments_count",
        "is_merged",
        to_local("created_at", settings).alias("created_at"),
        to_local("updated_at", settings).alias("updated_at"),
        to_local("closed_at", settings).alias("closed_at"),
        to_local("merged_at", settings).alias("merged_at"),
        "additions_count",
        "deletions_count",
        "changed_files_count",
        total.alias("total_changes"),
        "review_comments_count",
        "commits_count",
        to_local("first_user_review_at", settings).alias("first_user_review_at"),
        to_local("first_bot_review_at", settings).alias("first_bot_review_at"),
        "total_review_count",
        F.when(merged, hours_between("created_at", "merged_at")).alias("cycle_time_hours"),
        F.when(merged, days_between("created_at", "merged_at", settings)).alias(
            "cycle_time_days"
        ),
        hours_between("created_at", "first_user_review_at").alias(
            "time_to_first_review_hours"
        ),
        "_extracted_at",
        size_bucket(total, settings).alias("pr_size"),
    )


def completed() -> Column:
    """Whether a staged issue was closed as completed.

    Three-valued on purpose: NULL for an issue closed without a reason, false
    when it is not closed or closed otherwise.
    """
    return (F.col("issue_state") == F.lit("closed")) & (F.col("state_reason") == F.lit("completed"))


def fct_issues(stg_issues: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Human-authored issues with local times, bug flag, close times and bucket."""
    issues = B.filter_human_authors(stg_issues, "author_type", settings)
    hours = hours_between("created_at", "closed_at")
    days = days_between("created_at", "closed_at", settings)
    closed = F.col("closed_at")
    return issues.select(
        "issue_id",
        "issue_number",
        "issue_title",
        "issue_state",
        "state_reason",
        to_local("created_at", settings).alias("created_at"),
        to_local("updated_at", settings).alias("updated_at"),
        to_local("closed_at", settings).alias("closed_at"),
        "author_contributor_key",
        "author_login",
        "author_id",
        "author_type",
        "author_association",
        "comment_count",
        "label_names",
        has_label("label_names", settings.bug_label).alias("is_bug"),
        hours.alias("hours_to_close"),
        days.alias("days_to_close"),
        closed.isNotNull().alias("is_resolved"),
        closed.isNull().alias("is_open"),
        completed().alias("is_completed"),
        "_extracted_at",
        resolution_bucket(closed, hours, days, settings).alias("resolution_bucket"),
    )
