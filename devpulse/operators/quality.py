"""Data-quality checks: each returns its violating rows and passes when empty.

Checks that scan the same model are fused into one aggregate per model, so
the ten not-null tests cost eight scans and every uniqueness test is one
partially aggregated count per key.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.config import DEFAULTS, Settings

NOT_NULL_TESTS = (
    ("stg_pull_requests", "pr_id"),
    ("stg_reviews", "review_id"),
    ("stg_issues", "issue_id"),
    ("stg_commits", "commit_sha"),
    ("contributors_spine", "contributor_key"),
    ("dim_contributors", "contributor_key"),
    ("fct_pull_requests", "pr_id"),
    ("fct_pull_requests", "created_at"),
    ("fct_issues", "issue_id"),
    ("fct_issues", "created_at"),
)

UNIQUE_TESTS = (
    ("stg_pull_requests", "pr_id"),
    ("stg_reviews", "review_id"),
    ("stg_issues", "issue_id"),
    ("stg_commits", "commit_sha"),
    ("contributors_spine", "contributor_key"),
    ("dim_contributors", "contributor_key"),
    ("fct_pull_requests", "pr_id"),
    ("fct_issues", "issue_id"),
)

RELATIONSHIP_TESTS = (
    ("fct_pull_requests", "author_contributor_key"),
    ("fct_issues", "author_contributor_key"),
)

ACCEPTED_PR_STATES = ("open", "closed")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_not_null(models: dict[str, DataFrame]) -> DataFrame:
    """Rows with a NULL in each tested column, one row per (model, column)."""
    frames = []
    for model in dict.fromkeys(m for m, _ in NOT_NULL_TESTS):
        cols = [c for m, c in NOT_NULL_TESTS if m == model]
        agg = models[model].agg(
            *[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in cols]
        )
        stacked = agg.select(
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit(model).alias("model"),
                            F.lit(c).alias("column_name"),
                            F.col(c).alias("failing_rows"),
                        )
                        for c in cols
                    ]
                )
            )
        )
        frames.append(stacked)
    return _union(frames).withColumn("passed", F.col("failing_rows") == 0)


def check_unique(models: dict[str, DataFrame]) -> DataFrame:
    """Non-null key values occurring more than once, with their counts."""
    frames = [
        models[model]
        .filter(F.col(col).isNotNull())
        .groupBy(F.col(col).cast("string").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(
            F.lit(model).alias("model"),
            F.lit(col).alias("column_name"),
            "key_value",
            "occurrences",
        )
        for model, col in UNIQUE_TESTS
    ]
    return _union(frames)


def check_accepted_values(
    df: DataFrame, column: str, accepted=ACCEPTED_PR_STATES
) -> DataFrame:
    """Values outside the accepted set with their row counts; NULL passes."""
    c = F.col(column)
    return (
        df.filter(c.isNotNull() & ~c.isin(*accepted))
        .groupBy(c.alias(column))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def check_relationships(models: dict[str, DataFrame], parent: str = "dim_contributors") -> DataFrame:
    """Author keys of the facts that the contributor dimension lacks.

    Fact rows are first counted per key, so only distinct keys meet the
    dimension in the anti join.
    """
    keys = models[parent].select(F.col("contributor_key").alias("author_contributor_key"))
    frames = []
    for model, col in RELATIONSHIP_TESTS:
        per_key = (
            models[model]
            .filter(F.col(col).isNotNull())
            .groupBy(F.col(col).alias("author_contributor_key"))
            .agg(F.count(F.lit(1)).alias("failing_rows"))
        )
        frames.append(
            per_key.join(keys, "author_contributor_key", "left_anti").select(
                F.lit(model).alias("model"), "author_contributor_key", "failing_rows"
            )
        )
    return _union(frames)


def check_time_order(stg_prs: DataFrame) -> DataFrame:
    """Staged PRs merged strictly before they were created."""
    return stg_prs.filter(F.col("merged_at") < F.col("created_at")).select(
        "pr_id", "pr_number", "created_at", "merged_at"
    )


def check_freshness(
    raw_tables: dict[str, DataFrame], as_of: dt.datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """One status per raw table: warn when empty or loaded over 30 days before as_of."""
    limit = F.lit(as_of) - F.make_dt_interval(F.lit(settings.freshness_days))
    frames = [
        df.agg(F.max("_extracted_at").alias("max_extracted_at")).select(
            F.lit(name).alias("table_name"), "max_extracted_at"
        )
        for name, df in raw_tables.items()
    ]
    m = F.col("max_extracted_at")
    return _union(frames).withColumn(
        "status", F.when(m.isNull() | (m < limit), F.lit("warn")).otherwise(F.lit("pass"))
    )


def _name(kind: str, model: str, column: str):
    return F.lit(f"{kind}__{model}__{column}")


def test_results(
    models: dict[str, DataFrame],
    raw_tables: dict[str, DataFrame],
    as_of: dt.datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """All model tests and freshness rules, one status row each.

    ``failures`` counts failing rows for not-null, relationship and time-order
    tests and failing values for uniqueness and accepted-values tests.
    """
    nn = check_not_null(models).select(
        F.concat_ws("__", F.lit("not_null"), "model", "column_name").alias("test_name"),
        F.lit("not_null").alias("kind"),
        F.col("failing_rows").alias("failures"),
    )
    uniq_counts = check_unique(models).groupBy("model", "column_name").agg(
        F.count(F.lit(1)).alias("n")
    )
    spark = models["stg_pull_requests"].sparkSession
    uniq_all = spark.createDataFrame(list(UNIQUE_TESTS), "model string, column_name string")
    uniq = uniq_all.join(uniq_counts, ["model", "column_name"], "left").select(
        F.concat_ws("__", F.lit("unique"), "model", "column_name").alias("test_name"),
        F.lit("unique").alias("kind"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("failures"),
    )
    accepted = check_accepted_values(models["stg_pull_requests"], "pr_state").agg(
        F.count(F.lit(1)).alias("failures")
    ).select(
        _name("accepted_values", "stg_pull_requests", "pr_state").alias("test_name"),
        F.lit("accepted_values").alias("kind"),
        F.col("failures").cast("bigint"),
    )
    rel_rows = check_relationships(models)
    rel = _union(
        [
            rel_rows.filter(F.col("model") == m)
            .agg(F.sum("failing_rows").alias("failures"))
            .select(
                _name("relationships", m, c).alias("test_name"),
                F.lit("relationships").alias("kind"),
                F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"),
            )
            for m, c in RELATIONSHIP_TESTS
        ]
    )
    order = check_time_order(models["stg_pull_requests"]).agg(
        F.count(F.lit(1)).alias("failures")
    ).select(
        _name("merged_before_created", "stg_pull_requests", "").alias("test_name"),
        F.lit("merged_before_created").alias("kind"),
        F.col("failures").cast("bigint"),
    )
    checks = _union([nn, uniq, accepted, rel, order]).withColumn(
        "status",
        F.when(F.col("failures") > 0, F.lit("fail")).otherwise(F.lit("pass")),
    )
    fresh = check_freshness(raw_tables, as_of, settings).select(
        F.concat(F.lit("freshness__"), F.col("table_name"), F.lit("__")).alias("test_name"),
        F.lit("freshness").alias("kind"),
        F.lit(0).cast("bigint").alias("failures"),
        "status",
    )
    return checks.unionByName(fresh)

