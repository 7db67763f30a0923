"""Reports over the facts and KPIs: series, pivots, label counts and profiles.

All results are small DataFrames computed on the executors; fact rows are
never collected. Profiles and label counts apply the KPI start date like the
KPIs do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.config import DEFAULTS, Settings
from devpulse.operators import blocks as B
from devpulse.operators import distributions as D
from devpulse.operators.kpis import since_kpi_start

PERCENTILE_LEVELS = (25, 33, 50, 66, 75, 90, 95)
BUCKET_COLUMNS = (
    ("within_24h", "within_24h"),
    ("within_7_days", "within_7_days"),
    ("within_14_days", "within_14_days"),
    ("within_30_days", "within_30_days"),
    ("over_30_days", "over_30_days"),
    ("open", "still_open"),
)
PR_SIZE_BINS = 40
HOURS_BINS = 30


# Label rows and counts ------------------------------------------------------


def pr_label_rows(stg_prs: DataFrame) -> DataFrame:
    """One row per PR and label element, with its 0-based position."""
    return stg_prs.select(
        "pr_id", "pr_number", F.posexplode("label_names").alias("position", "label")
    ).select("pr_id", "pr_number", F.col("position").cast("int"), "label")


def label_frequency(fct_issues: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Issues per label since the KPI start, most used first."""
    return (
        since_kpi_start(fct_issues, settings)
        .select(F.explode("label_names").alias("label"))
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("issue_count"))
        .orderBy(F.col("issue_count").desc(), "label")
    )


# Series and pivots -----------------------------------------------------------


def cycle_time_pivot(kpi_cycle_time: DataFrame) -> DataFrame:
    """Non-null cycle-time medians as one row per month, a column per size."""
    return (
        kpi_cycle_time.filter(F.col("median_cycle_time_hours").isNotNull())
        .groupBy("creation_month")
        .pivot("pr_size", ["small", "medium"])
        .agg(F.max("median_cycle_time_hours"))
        .select(
            "creation_month",
            F.col("small").cast("double").alias("small_median_hours"),
            F.col("medium").cast("double").alias("medium_median_hours"),
        )
        .orderBy("creation_month")
    )


def bug_bucket_pivot(
    kpi_buckets: DataFrame, as_of: dt.date, settings: Settings = DEFAULTS
) -> DataFrame:
    """The trailing weeks of bug buckets, one row per week, six ordered columns.

    Weeks start on or after ``as_of`` minus the trailing months; a missing
    bucket count is 0. ``week_label`` is like ``06 Jan``.
    """
    recent = B.filter_trailing_months(kpi_buckets, "creation_week", settings.trailing_months, as_of)
    wide = (
        recent.groupBy("creation_week")
        .pivot("resolution_bucket", [b for b, _ in BUCKET_COLUMNS])
        .agg(F.sum("bug_count"))
    )
    return wide.select(
        "creation_week",
        F.date_format("creation_week", "dd MMM").alias("week_label"),
        *[
            F.coalesce(F.col(b), F.lit(0)).cast("bigint").alias(name)
            for b, name in BUCKET_COLUMNS
        ],
    ).orderBy("creation_week")


def review_wait_trend(kpi_ttfr: DataFrame) -> DataFrame:
    """Monthly first-review series, oldest first, share as a percentage."""
    return kpi_ttfr.select(
        "creation_month",
        "median_time_to_first_review_hours",
        (F.col("pct_reviewed_within_24h") * 100).alias("pct_reviewed_within_24h"),
    ).orderBy("creation_month")


def bug_resolution_trend(kpi_bug_time: DataFrame) -> DataFrame:
    """Quarterly bug-resolution series, oldest first, share as a percentage."""
    return kpi_bug_time.select(
        "creation_quarter",
        "median_hours_to_resolve",
        (F.col("pct_resolved_within_7d") * 100).alias("pct_resolved_within_7d"),
    ).orderBy("creation_quarter")


# Value populations -------------------------------------------------------------


def pr_sizes(fct_prs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Known PR sizes (changed lines) since the KPI start."""
    rows = since_kpi_start(fct_prs.filter(F.col("total_changes").isNotNull()), settings)
    return D.values_of(rows, "total_changes")


def capped_pr_sizes(fct_prs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    return D.clip_upper(D.folded(pr_sizes(fct_prs, settings)), settings.size_cap_lines)


def cycle_hours(fct_prs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Cycle hours of merged PRs under the outlier cutoff since the start."""
    ct = F.col("cycle_time_hours")
    rows = fct_prs.filter(
        F.col("is_merged") & ct.isNotNull() & (ct < settings.outlier_hours)
    )
    return D.values_of(since_kpi_start(rows, settings), "cycle_time_hours")


def review_waits(fct_prs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    rows = fct_prs.filter(F.col("time_to_first_review_hours").isNotNull())
    return D.values_of(since_kpi_start(rows, settings), "time_to_first_review_hours")


def bug_close_hours(fct_issues: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Hours to close of bugs closed for any reason, non-negative, since the start."""
    rows = B.filter_bugs(fct_issues, "closed")
    return D.values_of(since_kpi_start(rows, settings), "hours_to_close")


def _capped_at_quantile(values: DataFrame, q: float) -> DataFrame:
    values = D.folded(values)
    return D.clip_upper(values, D.quantile(values, q))


# Percentiles and profiles --------------------------------------------------------


def percentile_table(values: DataFrame, quantiles) -> DataFrame:
    """One row per report level from an array-valued quantile aggregate of ``v``."""
    levels = F.array(*[F.lit(x) for x in PERCENTILE_LEVELS])
    return (
        values.agg(F.count("v").alias("n"), quantiles.alias("q"))
        .filter(F.col("n") > 0)
        .select(F.posexplode(F.arrays_zip(levels.alias("level"), F.col("q").alias("value"))))
        .select(
            F.concat(F.lit("p"), F.col("col.level").cast("string")).alias("percentile"),
            F.col("col.level").cast("int").alias("level"),
            F.col("col.value").cast("bigint").alias("lines"),
        )
        .orderBy("level")
    )


def pr_size_percentiles(fct_prs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Exact, interpolated PR size percentiles, truncated toward zero."""
    q = F.percentile("v", F.array(*[F.lit(x / 100) for x in PERCENTILE_LEVELS]))
    return percentile_table(pr_sizes(fct_prs, settings), q)


def approx_pr_size_percentiles(
    fct_prs: DataFrame, settings: Settings = DEFAULTS, accuracy: int = 10_000
) -> DataFrame:
    """PR size percentiles from a mergeable quantile sketch (rank error n/accuracy).

    Each answer is an input value, so it needs no truncation.
    """
    q = F.percentile_approx(
        "v", F.array(*[F.lit(x / 100) for x in PERCENTILE_LEVELS]), accuracy
    )
    return percentile_table(pr_sizes(fct_prs, settings), q)


def cycle_time_outlier_share(fct_prs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Number and percentage of merged PRs at or over the outlier cutoff."""
    ct = F.col("cycle_time_hours")
    rows = since_kpi_start(fct_prs.filter(F.col("is_merged") & ct.isNotNull()), settings)
    agg = rows.agg(
        F.count_if(ct >= settings.outlier_hours).cast("bigint").alias("n_outliers"),
        F.count(F.lit(1)).alias("n_total"),
    )
    return agg.select(
        "n_outliers",
        "n_total",
        F.when(F.col("n_total") > 0, F.col("n_outliers").cast("double") * 100 / F.col("n_total"))
        .cast("double")
        .alias("pct_outliers"),
    )


def pr_size_profile(fct_prs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count, median and mean before capping, and sizes over the cap."""
    v = F.col("v")
    return pr_sizes(fct_prs, settings).agg(
        F.count(F.lit(1)).alias("n_prs"),
        F.median(v).cast("double").alias("median_lines"),
        F.avg(v).cast("double").alias("mean_lines"),
        F.count_if(v > settings.size_cap_lines).cast("bigint").alias("n_over_cap"),
        F.lit(settings.size_cap_lines).cast("int").alias("cap"),
    )


def cycle_time_profile(fct_prs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count, exact median and mean of merged PRs' cycle hours under the cutoff."""
    v = F.col("v")
    return cycle_hours(fct_prs, settings).agg(
        F.count(F.lit(1)).alias("n_prs"),
        F.median(v).cast("double").alias("median_hours"),
        F.avg(v).cast("double").alias("mean_hours"),
    )


def review_wait_profile(fct_prs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Waits capped at their own 95th percentile: cap, count above, capped median."""
    values = D.folded(review_waits(fct_prs, settings))
    cap = D.quantile(values, settings.review_wait_quantile)
    v, k = F.col("v"), F.col("cap")
    return values.select("v", "n", cap.alias("cap")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_prs"),
        cap.cast("double").alias("cap"),
        F.sum(F.when(v > k, F.col("n")).otherwise(0)).alias("n_above_cap"),
        F.percentile(F.least(v, k), 0.5, F.col("n")).alias("median_capped"),
    )


def bug_resolution_profile(fct_issues: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Close hours capped at their own 90th percentile: cap, count above, stats."""
    values = D.folded(bug_close_hours(fct_issues, settings))
    cap = D.quantile(values, settings.bug_close_quantile)
    v, k = F.col("v"), F.col("cap")
    c = F.least(v, k)
    return values.select("v", "n", cap.alias("cap")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_bugs"),
        cap.cast("double").alias("cap"),
        F.sum(F.when(v > k, F.col("n")).otherwise(0)).alias("n_above_cap"),
        F.percentile(c, 0.5, F.col("n")).alias("median_capped"),
        (F.sum(c * F.col("n")) / F.sum("n")).alias("mean_capped"),
    )


# Histograms and densities -------------------------------------------------------


def pr_size_histogram(fct_prs, settings: Settings = DEFAULTS) -> DataFrame:
    """40-bin histogram of PR sizes capped at the size cap."""
    return D.histogram(capped_pr_sizes(fct_prs, settings), PR_SIZE_BINS)


def pr_size_density(fct_prs, settings: Settings = DEFAULTS) -> DataFrame:
    """Kernel density of capped PR sizes on the 40-bin histogram's count scale."""
    return D.density(capped_pr_sizes(fct_prs, settings), PR_SIZE_BINS)


def cycle_time_histogram(fct_prs, settings: Settings = DEFAULTS) -> DataFrame:
    """30-bin histogram of cycle hours under the outlier cutoff."""
    return D.histogram(D.folded(cycle_hours(fct_prs, settings)), HOURS_BINS)


def cycle_time_density(fct_prs, settings: Settings = DEFAULTS) -> DataFrame:
    """Kernel density of cycle hours on the 30-bin histogram's count scale."""
    return D.density(D.folded(cycle_hours(fct_prs, settings)), HOURS_BINS)


def review_wait_histogram(fct_prs, settings: Settings = DEFAULTS) -> DataFrame:
    """30-bin histogram of first-review waits capped at their 95th percentile."""
    capped = _capped_at_quantile(review_waits(fct_prs, settings), settings.review_wait_quantile)
    return D.histogram(capped, HOURS_BINS)


def review_wait_density(fct_prs, settings: Settings = DEFAULTS) -> DataFrame:
    """Kernel density of capped first-review waits, 30-bin count scale."""
    capped = _capped_at_quantile(review_waits(fct_prs, settings), settings.review_wait_quantile)
    return D.density(capped, HOURS_BINS)


def bug_resolution_histogram(fct_issues, settings: Settings = DEFAULTS) -> DataFrame:
    """30-bin histogram of bug close hours capped at their 90th percentile."""
    capped = _capped_at_quantile(bug_close_hours(fct_issues, settings), settings.bug_close_quantile)
    return D.histogram(capped, HOURS_BINS)


def bug_resolution_density(fct_issues, settings: Settings = DEFAULTS) -> DataFrame:
    """Kernel density of capped bug close hours, 30-bin count scale."""
    capped = _capped_at_quantile(bug_close_hours(fct_issues, settings), settings.bug_close_quantile)
    return D.density(capped, HOURS_BINS)
