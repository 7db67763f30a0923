"""The transform: build every model from the raw tables, dependencies first.

Staging models and the spine are published as views in the schemas of their layers (cheap,
always current); facts, the dimension and the KPIs are written as tables, each replaced
atomically. Staging stays persisted for the run, so every payload is parsed
once whether the facts, the dimension or the spine read it; KPIs are
computed from the fact tables as written.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.config import DEFAULTS, Settings
from devpulse.models import Models
from devpulse.operators import contributors, kpis, staging
from devpulse.sources.raw import RAW_TABLES, Raw
from devpulse.sources.tables import Warehouse

VIEWS = (
    ("stg_pull_requests", "staging", "pull_requests"),
    ("stg_reviews", "staging", "reviews"),
    ("stg_issues", "staging", "issues"),
    ("stg_commits", "staging", "commits"),
    ("contributors_spine", "intermediate", None),
)
STAGING_SQL = {
    "stg_pull_requests": staging.pull_requests_sql,
    "stg_reviews": staging.reviews_sql,
    "stg_issues": staging.issues_sql,
    "stg_commits": staging.commits_sql,
}

TABLES = (
    ("fct_pull_requests", "marts"),
    ("fct_issues", "marts"),
    ("dim_contributors", "marts"),
    ("kpi_cycle_time", "kpi"),
    ("kpi_time_to_first_review", "kpi"),
    ("kpi_bug_resolution_time", "kpi"),
    ("kpi_bug_resolution_buckets", "kpi"),
)


@contextmanager
def staged_once(m: Models, *also: str):
    """Keep the four staging frames for the duration of a run, and the models named in ``also``.

    Facts, the dimension and the tests all start from staging; persisting it
    (memory, spilling to disk) means each payload is parsed once per run
    instead of once per consumer. Lost blocks are recomputed from lineage.
    """
    frames = [m.stg_pull_requests, m.stg_reviews, m.stg_issues, m.stg_commits, *(getattr(m, name) for name in also)]
    for df in frames:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield m
    finally:
        for df in frames:
            df.unpersist()


def publish_views(raw: Raw, wh: Warehouse) -> None:
    """Define the staging models over the raw tables, and the spine over these, in the catalog."""
    names = raw.names
    if names is None:  # rows that SQL text can't name become tables first
        for t in RAW_TABLES:
            wh.publish_table(raw.table(t), "raw", f"{t}_given")
        names = [wh.qualified("raw", f"{t}_given") for t in RAW_TABLES]
    sources = dict(zip(RAW_TABLES, names, strict=True))
    for name, layer, source in VIEWS:
        if source:
            wh.publish_view(STAGING_SQL[name](sources[source]), layer, name)
    staged = (wh.qualified("staging", name) for name in STAGING_SQL)
    wh.publish_view(contributors.spine_sql(f"({contributors.activity_sql(*staged)})"), "intermediate", "contributors_spine")


def build_all_models(
    spark: SparkSession, raw: Raw, wh: Warehouse, settings: Settings = DEFAULTS,
    models: Models | None = None,
) -> DataFrame:
    """Build the twelve models and return one row per model with its row count."""
    if models is not None:
        return _build(spark, raw, wh, settings, models)
    with staged_once(Models(raw, settings)) as m:
        return _build(spark, raw, wh, settings, m)


def _build(spark: SparkSession, raw: Raw, wh: Warehouse, settings: Settings, m: Models) -> DataFrame:
    counts: list[tuple[str, str, str, int]] = []
    publish_views(raw, wh)
    fct_prs = wh.publish_table(m.fct_pull_requests, "marts", "fct_pull_requests")
    fct_issues = wh.publish_table(m.fct_issues, "marts", "fct_issues")
    dim = wh.publish_table(m.dim_contributors, "marts", "dim_contributors")
    built = {
        "fct_pull_requests": fct_prs,
        "fct_issues": fct_issues,
        "dim_contributors": dim,
        "kpi_cycle_time": wh.publish_table(
            kpis.kpi_cycle_time(fct_prs, settings), "kpi", "kpi_cycle_time"
        ),
        "kpi_time_to_first_review": wh.publish_table(
            kpis.kpi_time_to_first_review(fct_prs, settings), "kpi", "kpi_time_to_first_review"
        ),
        "kpi_bug_resolution_time": wh.publish_table(
            kpis.kpi_bug_resolution_time(fct_issues, settings), "kpi", "kpi_bug_resolution_time"
        ),
        "kpi_bug_resolution_buckets": wh.publish_table(
            kpis.kpi_bug_resolution_buckets(fct_issues, settings),
            "kpi",
            "kpi_bug_resolution_buckets",
        ),
    }
    for name, layer, source in VIEWS:
        # Staging is one row per raw row, so its count is the raw table's
        # (answered from Parquet footers); the spine has to be evaluated.
        frame = raw.table(source) if source else m.contributors_spine
        counts.append((name, layer, "view", frame.count()))
    for name, layer in TABLES:
        counts.append((name, layer, "table", built[name].count()))
    return spark.createDataFrame(
        counts, "model string, layer string, kind string, row_count bigint"
    ).orderBy(F.array_position(F.lit([n for n, *_ in VIEWS] + [n for n, _ in TABLES]), F.col("model")))


def built_models(wh: Warehouse, m: Models | None = None) -> dict[str, DataFrame]:
    """The models of the last build, by name, as published; views come from ``m``, if given, which may hold them ready."""
    out = {name: getattr(m, name) if m else wh.table(layer, name) for name, layer, _ in VIEWS}
    out.update({name: wh.table(layer, name) for name, layer in TABLES})
    return out
