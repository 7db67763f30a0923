"""Period KPIs over the facts.

Each KPI is a single hash aggregate keyed by a local period start (and a
bucket). Medians are exact: ``percentile`` keeps one counter per distinct
value per group and merges partial buffers across tasks, so a busy month costs
memory proportional to its distinct whole-hour values, not to its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.config import DEFAULTS, Settings
from devpulse.functions import period_start
from devpulse.operators import blocks as B

SIZE_ORDER = ("small", "medium", "large")


def since_kpi_start(fact: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Rows whose local creation date is on or after the KPI start date."""
    return B.filter_kpi_start(fact, settings)


def valid_cycles(fct_prs: DataFrame) -> DataFrame:
    """Merged PRs with a positive cycle time (same-hour merges drop out)."""
    return B.filter_valid_cycles(fct_prs)


def cycle_time_rows(fct_prs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The KPI's input rows with their month: valid cycles since the start."""
    return since_kpi_start(valid_cycles(fct_prs), settings).withColumn(
        "creation_month", period_start("created_at", "month")
    )


def sort_by_size(df: DataFrame, period: str) -> DataFrame:
    """Period descending, then small, medium, large."""
    return df.orderBy(
        F.col(period).desc(), F.array_position(F.lit(list(SIZE_ORDER)), F.col("pr_size"))
    )


def kpi_cycle_time(fct_prs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Monthly cycle time by size: count, exact median (hidden for large), mean."""
    rows = cycle_time_rows(fct_prs, settings)
    agg = rows.groupBy("creation_month", "pr_size").agg(
        B.grouped_count().alias("merged_pr_count"),
        B.suppressed_median("cycle_time_hours", "pr_size", "large").alias("median_cycle_time_hours"),
        B.grouped_mean("cycle_time_hours").alias("mean_cycle_time_hours"),
    )
    return sort_by_size(agg, "creation_month")


def approx_cycle_time_medians(
    fct_prs: DataFrame, settings: Settings = DEFAULTS, accuracy: int = 10_000
) -> DataFrame:
    """``kpi_cycle_time`` with an approximate median for very large histories.

    ``percentile_approx`` keeps a bounded sketch per group whatever the number
    of distinct values; with ``accuracy`` 10,000 its rank error is at most
    n / 10,000, far inside one percent. Counts and means stay exact.
    """
    rows = cycle_time_rows(fct_prs, settings)
    agg = rows.groupBy("creation_month", "pr_size").agg(
        F.count(F.lit(1)).alias("merged_pr_count"),
        F.when(
            F.col("pr_size") != F.lit("large"),
            F.percentile_approx("cycle_time_hours", 0.5, accuracy).cast("double"),
        ).alias("median_cycle_time_hours"),
        F.avg("cycle_time_hours").cast("double").alias("mean_cycle_time_hours"),
    )
    return sort_by_size(agg, "creation_month")


def kpi_time_to_first_review(
    fct_prs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Monthly first human review wait of reviewed PRs, merged or not.

    The count keeps the name ``merged_pr_count`` although unmerged PRs count.
    Zero and negative waits stay.
    """
    rows = since_kpi_start(
        fct_prs.filter(F.col("time_to_first_review_hours").isNotNull()), settings
    )
    wait = F.col("time_to_first_review_hours")
    return (
        rows.groupBy(period_start("created_at", "month").alias("creation_month"))
        .agg(
            B.grouped_count().alias("merged_pr_count"),
            B.grouped_median(wait).alias("median_time_to_first_review_hours"),
            B.share_within(wait, settings.review_target_hours).alias("pct_reviewed_within_24h"),
        )
        .orderBy(F.col("creation_month").desc())
    )


def kpi_bug_resolution_time(
    fct_issues: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Quarterly completed bugs: count, exact median and mean hours, 7-day share."""
    rows = since_kpi_start(B.filter_bugs(fct_issues, "completed"), settings)
    hours = F.col("hours_to_close")
    return (
        rows.groupBy(period_start("created_at", "quarter").alias("creation_quarter"))
        .agg(
            B.grouped_count().alias("resolved_bug_count"),
            B.grouped_median(hours).alias("median_hours_to_resolve"),
            B.grouped_mean(hours).alias("mean_hours_to_resolve"),
            B.share_within("days_to_close", settings.fix_target_days).alias(
                "pct_resolved_within_7d"
            ),
        )
        .orderBy(F.col("creation_quarter").desc())
    )


def bug_bucket_rows(fct_issues: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Completed or still-open bugs since the start (other closes are out)."""
    return since_kpi_start(B.filter_bugs(fct_issues, "completed_or_open"), settings)


def kpi_bug_resolution_buckets(
    fct_issues: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Weekly count of completed or open bugs per resolution bucket."""
    rows = bug_bucket_rows(fct_issues, settings)
    return (
        rows.groupBy(
            period_start("created_at", "week").alias("creation_week"), "resolution_bucket"
        )
        .agg(B.grouped_count().alias("bug_count"))
        .orderBy(F.col("creation_week").desc(), "resolution_bucket")
    )
