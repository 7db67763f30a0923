"""Reusable building blocks the models are composed of.

Filters return DataFrames; aggregate helpers return ``Column`` expressions
for use inside ``agg``. All are built-ins, so Catalyst can fuse, push and
prune them like hand-written expressions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.config import DEFAULTS, Settings


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Filters ----------------------------------------------------------------------


def filter_human_authors(df: DataFrame, column: str = "author_type", settings: Settings = DEFAULTS) -> DataFrame:
    """Rows whose account type is exactly the human type; bots, others and NULL go."""
    return df.filter(F.col(column) == settings.human_type)


def filter_non_draft(df: DataFrame) -> DataFrame:
    """Rows with ``is_draft`` false; NULL goes too."""
    return df.filter(F.col("is_draft") == F.lit(False))


def filter_kpi_start(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Rows whose local creation date is on or after the KPI start date."""
    return df.filter(F.to_date("created_at") >= F.lit(settings.kpi_start))


def filter_valid_cycles(fct_prs: DataFrame) -> DataFrame:
    """Merged PRs with a positive cycle time (same-hour merges drop out)."""
    return fct_prs.filter(F.col("is_merged") & (F.col("cycle_time_hours") > 0))


BUG_SCOPES = ("completed", "completed_or_open", "closed")


def filter_bugs(fct_issues: DataFrame, scope: str) -> DataFrame:
    """Bug populations: completed; completed or still open; closed for any reason."""
    bug = F.col("is_bug")
    if scope == "completed":
        return fct_issues.filter(bug & F.col("is_completed"))
    if scope == "completed_or_open":
        return fct_issues.filter(bug & (F.col("is_completed") | F.col("is_open")))
    if scope == "closed":
        return fct_issues.filter(bug & F.col("is_resolved") & (F.col("hours_to_close") >= 0))
    raise ValueError(f"unknown bug scope {scope!r}")


def filter_trailing_months(df: DataFrame, column: str, months: int, as_of: dt.date) -> DataFrame:
    """Rows on or after ``as_of`` minus ``months`` calendar months."""
    return df.filter(F.col(column) >= F.add_months(F.lit(as_of), -months))


# Row selection ------------------------------------------------------------------


def latest_per_key(
    df: DataFrame, key: str, order: list[Column | str], carry: list[str]
) -> DataFrame:
    """One row per key: the ``carry`` columns of the row greatest by ``order``.

    A column that is both carried and named in ``order`` travels once.

    A ``max`` over an ordered struct (NULL lowest in every position), so the
    work is a partially aggregated group-by: a key with a third of all rows
    is folded inside each task and never sorted whole in one task, as a
    ``row_number`` window would.
    """
    ranks = [F.col(o) if isinstance(o, str) else o.alias(f"_rank{i}") for i, o in enumerate(order)]
    best = F.max(F.struct(*ranks, *[F.col(c) for c in carry if c not in [o for o in order if isinstance(o, str)]])).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in carry])


# Aggregate expressions --------------------------------------------------------------


def grouped_count() -> Column:
    return F.count(F.lit(1))


def grouped_median(column: Column | str) -> Column:
    """Exact median, the two middle values of an even group averaged."""
    return F.median(_c(column)).cast("double")


def grouped_mean(column: Column | str) -> Column:
    return F.avg(_c(column)).cast("double")


def suppressed_median(column: Column | str, label: str, hidden: str) -> Column:
    """Exact median, NULL for groups whose ``label`` column equals ``hidden``."""
    return F.when(F.col(label) != F.lit(hidden), grouped_median(column))


def share_within(column: Column | str, limit: float) -> Column:
    """Fraction of rows with ``column <= limit``; NULL counts in the denominator only."""
    return (F.count_if(_c(column) <= limit) / F.count(F.lit(1))).cast("double")


# Scalars ----------------------------------------------------------------------------


def total_changes(additions: Column | str, deletions: Column | str) -> Column:
    """Added plus deleted lines; NULL when either is unknown."""
    return _c(additions) + _c(deletions)


def json_array_count(array: Column | str) -> Column:
    """Length of a parsed JSON array, NULL when it is absent."""
    return F.array_size(_c(array)).cast("bigint")
