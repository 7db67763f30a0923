"""The analysis report as one job: every series, pivot, count and profile.

The models are built first, so each report reads the written fact and KPI
tables instead of re-parsing payloads; each report is then published as its
own table in the ``reports`` layer for a dashboard to read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from devpulse.config import DEFAULTS, Settings
from devpulse.operators import reports as R
from devpulse.plans.transform import build_all_models
from devpulse.sources.raw import Raw
from devpulse.sources.tables import Warehouse


def report_frames(
    fct_prs: DataFrame,
    fct_issues: DataFrame,
    kpi: dict[str, DataFrame],
    as_of: dt.date,
    settings: Settings = DEFAULTS,
) -> dict[str, DataFrame]:
    """Every report of the analysis, by name."""
    s = settings
    return {
        "cycle_time_pivot": R.cycle_time_pivot(kpi["kpi_cycle_time"]),
        "review_wait_trend": R.review_wait_trend(kpi["kpi_time_to_first_review"]),
        "bug_resolution_trend": R.bug_resolution_trend(kpi["kpi_bug_resolution_time"]),
        "bug_bucket_pivot": R.bug_bucket_pivot(kpi["kpi_bug_resolution_buckets"], as_of, s),
        "label_frequency": R.label_frequency(fct_issues, s),
        "pr_size_percentiles": R.pr_size_percentiles(fct_prs, s),
        "pr_size_profile": R.pr_size_profile(fct_prs, s),
        "pr_size_histogram": R.pr_size_histogram(fct_prs, s),
        "pr_size_density": R.pr_size_density(fct_prs, s),
        "cycle_time_outlier_share": R.cycle_time_outlier_share(fct_prs, s),
        "cycle_time_profile": R.cycle_time_profile(fct_prs, s),
        "cycle_time_histogram": R.cycle_time_histogram(fct_prs, s),
        "cycle_time_density": R.cycle_time_density(fct_prs, s),
        "review_wait_profile": R.review_wait_profile(fct_prs, s),
        "review_wait_histogram": R.review_wait_histogram(fct_prs, s),
        "review_wait_density": R.review_wait_density(fct_prs, s),
        "bug_resolution_profile": R.bug_resolution_profile(fct_issues, s),
        "bug_resolution_histogram": R.bug_resolution_histogram(fct_issues, s),
        "bug_resolution_density": R.bug_resolution_density(fct_issues, s),
    }


def notebook_report(
    spark: SparkSession, raw: Raw, wh: Warehouse, as_of: dt.date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the models, publish every report table, list them with row counts."""
    build_all_models(spark, raw, wh, settings)
    kpi = {n: wh.table("kpi", n) for n in (
        "kpi_cycle_time", "kpi_time_to_first_review", "kpi_bug_resolution_time",
        "kpi_bug_resolution_buckets",
    )}
    frames = report_frames(
        wh.table("marts", "fct_pull_requests"), wh.table("marts", "fct_issues"), kpi, as_of, settings
    )
    rows = []
    for name, df in frames.items():
        rows.append((name, wh.publish_table(df, "reports", name).count(), as_of))
    return spark.createDataFrame(rows, "report string, row_count bigint, as_of date")
