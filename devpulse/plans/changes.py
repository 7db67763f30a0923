"""What an update run would change in each model, before anything is published."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.config import DEFAULTS, Settings
from devpulse.models import Models
from devpulse.plans import upsert
from devpulse.plans.refresh import KPIS
from devpulse.sources.raw import RAW_TABLES, Landed, Raw

#: The columns that tell the rows of each model apart.
MODEL_KEYS = {
    "stg_pull_requests": ("pr_id",),
    "stg_reviews": ("review_id",),
    "stg_issues": ("issue_id",),
    "stg_commits": ("commit_sha",),
    "contributors_spine": ("contributor_key",),
    "fct_pull_requests": ("pr_id",),
    "fct_issues": ("issue_id",),
    "dim_contributors": ("contributor_key",),
    **{name: tuple(c for c in columns if c) for name, columns in KPIS.items()},
}
#: Load times and whole documents say nothing about a model's content.
NOT_COMPARED = ("_extracted_at", "payload")


def merged_raw(stored: Raw, landed: Landed, settings: Settings = DEFAULTS) -> Raw:
    """The raw tables as an update run would leave them; nothing is written."""
    return Raw(*(upsert.merge_table(t, stored, landed, settings) for t in RAW_TABLES))


def compare_rows(before: DataFrame, after: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """One row: row counts of both sides, and how many keys were added, removed or changed.

    A key has changed if its sets of distinct rows differ. Nulls equal nulls, also in keys. Equal
    rows meet in the first aggregate, so the second one moves only keys and counts.
    """
    columns = [c for c in before.columns if c not in NOT_COMPARED]
    old = before.select(*columns, F.lit(1).alias("_before"), F.lit(0).alias("_after"))
    new = after.select(*columns, F.lit(0).alias("_before"), F.lit(1).alias("_after"))
    sums = [F.sum(c).alias(c) for c in ("_before", "_after")]
    rows = old.unionByName(new).groupBy(*columns).agg(*sums)
    one_sided = (F.col("_before") == 0) | (F.col("_after") == 0)
    keys = rows.groupBy(*key).agg(*sums, F.max(one_sided).alias("_differs"))
    return keys.agg(
        F.coalesce(F.sum("_before"), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum("_after"), F.lit(0)).alias("rows_after"),
        F.count_if(F.col("_before") == 0).alias("keys_added"),
        F.count_if(F.col("_after") == 0).alias("keys_removed"),
        F.count_if((F.col("_before") > 0) & (F.col("_after") > 0) & F.col("_differs")).alias("keys_changed"),
    )


def model_changes(before: Models, after: Models) -> DataFrame:
    """One row per model with what differs between two sets of raw tables."""
    compared = [
        compare_rows(getattr(before, name), getattr(after, name), key).select(F.lit(name).alias("model"), "*")
        for name, key in MODEL_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, compared)
