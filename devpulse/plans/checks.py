"""The test run: every model test and freshness rule over the built models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from devpulse.config import DEFAULTS, Settings
from devpulse.operators import quality
from devpulse.models import Models
from devpulse.plans.transform import build_all_models, built_models, staged_once
from devpulse.sources.raw import RAW_TABLES, Raw
from devpulse.sources.tables import Warehouse


def run_data_tests(
    spark: SparkSession,
    raw: Raw,
    wh: Warehouse,
    as_of: dt.datetime,
    settings: Settings = DEFAULTS,
    build: bool = True,
) -> DataFrame:
    """Build the models (unless already built), then one status row per test.

    A failing test is a row with status ``fail``; it never stops the others.
    """
    if not build:
        raws = {t: raw.table(t) for t in RAW_TABLES}
        return quality.test_results(built_models(wh), raws, as_of, settings).orderBy("test_name")
    # Staging and the spine stay persisted through the build and the tests, so the tests
    # don't parse the payloads or aggregate all activity again. Staging has the load time
    # of every raw row, so freshness needs no scan of its own.
    with staged_once(Models(raw, settings), "contributors_spine") as m:
        build_all_models(spark, raw, wh, settings, models=m)
        staged = {t: getattr(m, f"stg_{t}") for t in RAW_TABLES}
        results = quality.test_results(built_models(wh, m), staged, as_of, settings)
        rows = results.collect()
    return spark.createDataFrame(rows, results.schema).orderBy("test_name")
