"""An update run: landed files into the raw tables, then models, tests and KPIs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.config import DEFAULTS, Settings
from devpulse.plans import checks, extract, upsert
from devpulse.sources.raw import LANDED_TABLES, RAW_TABLES, Landed, Raw
from devpulse.sources.tables import Warehouse

# Each KPI model with its period column and the column that splits a period, if any.
KPIS = {
    "kpi_cycle_time": ("creation_month", "pr_size"),
    "kpi_time_to_first_review": ("creation_month", None),
    "kpi_bug_resolution_time": ("creation_quarter", None),
    "kpi_bug_resolution_buckets": ("creation_week", "resolution_bucket"),
}


def merge_landed(wh: Warehouse, seed: Raw, landed: Landed, settings: Settings = DEFAULTS) -> Raw:
    """Merge landed documents into the warehouse's raw tables in place, and keep unreadable pages aside.

    A raw table that the warehouse lacks starts from ``seed``.
    """
    for feed in LANDED_TABLES:
        if feed != "pr_details":
            extract.quarantine(wh, landed, feed)
    tables = upsert.upsert_in_place(wh, seed, landed, RAW_TABLES, settings)
    return Raw(**tables, names=tuple(wh.qualified("raw", t) for t in RAW_TABLES))


def long_form(kpi: DataFrame, name: str) -> DataFrame:
    """One row per KPI row and measure."""
    period, category = KPIS[name]
    measures = [c for c in kpi.columns if c not in (period, category)]
    return kpi.select(
        F.lit(name).alias("kpi"),
        F.col(period).cast("date").alias("period_start"),
        (F.col(category) if category else F.lit("")).alias("category"),
        *[F.col(c).cast("double").alias(c) for c in measures],
    ).unpivot(["kpi", "period_start", "category"], measures, "measure", "value")


def refresh_warehouse(
    spark: SparkSession, wh: Warehouse, seed: Raw, landed: Landed, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge, rebuild all models, keep the test results and return the refreshed KPIs."""
    raw = merge_landed(wh, seed, landed, settings)
    results = checks.run_data_tests(spark, raw, wh, settings.as_of, settings)
    wh.publish_table(results, "tests", "data_tests")
    return reduce(DataFrame.unionByName, [long_form(wh.table("kpi", name), name) for name in KPIS])
