"""Physical plans: built-ins only, narrow staging, one parse per payload."""

import os

from devpulse import jobs
from devpulse.operators import quality
from devpulse.plans import transform


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_is_narrow_and_parses_once(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    for name in ("stg_pull_requests", "stg_reviews", "stg_issues", "stg_commits"):
        plan = _plan(getattr(jobs, name)(spark, d))
        assert "Exchange" not in plan, name
        assert plan.count("from_json(") == 1, name


def test_facts_parse_each_payload_once(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    m = jobs.models(spark, d)
    for df in (m.fct_pull_requests, m.fct_issues, m.kpi_cycle_time):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert _plan(m.fct_pull_requests).count("from_json(") == 2
    assert _plan(m.fct_issues).count("from_json(") == 1


def test_models_read_persisted_staging(spark, data_root):
    """Persisted staging rows stay in use whichever models are built over them, and in which order."""
    m = jobs.models(spark, os.path.join(data_root, "sf0.001"))
    with transform.staged_once(m):
        for name, frames in (("contributors_spine", 4), ("dim_contributors", 4), ("fct_pull_requests", 2), ("fct_issues", 1)):
            assert _plan(getattr(m, name)).count("InMemoryTableScan") == frames, name


def test_data_tests_read_what_the_build_keeps(spark, data_root, monkeypatch):
    """The tests aggregate no activity for the spine and scan no raw table for its load times."""
    plans, test_results = [], quality.test_results

    def planned(*args):
        results = test_results(*args)
        plans.append(_plan(results))
        return results

    monkeypatch.setattr(quality, "test_results", planned)
    assert jobs.run_data_tests(spark, os.path.join(data_root, "sf0.001")).count() == 26
    assert plans[0].count("InMemoryTableScan [contributor_key#") == 2
    assert "FileScan parquet [_extracted_at#" not in plans[0]


def test_no_python_in_any_job_plan(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    for name in ("dim_contributors", "kpi_bug_resolution_buckets", "pr_size_density",
                 "review_wait_histogram", "pr_detail_overlay", "upsert_raw_pull_requests"):
        plan = _plan(getattr(jobs, name)(spark, d))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan, name


def test_parquet_scan_reads_only_needed_columns(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    m = jobs.models(spark, d)
    plan = m.stg_reviews.select("review_id", "reviewer_type")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:string,payload:string>" in plan


def test_per_key_results_aggregate_before_the_shuffle(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    m = jobs.models(spark, d)
    for df, fn in (
        (m.dim_contributors, "partial_max"),
        (m.contributors_spine, "partial_max"),
        (m.pr_review_summary, "partial_min"),
        (m.contributor_role_stats, "partial_count"),
    ):
        plan = _plan(df)
        assert fn in plan, fn


def test_hot_key_gives_exact_results(spark):
    """One account holds a third of all rows; counts and latest login stay exact."""
    from pyspark.sql import functions as F

    from devpulse.operators import contributors

    n = 30000
    rows = spark.range(n).select(
        F.lit("reviewer").alias("role"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 97).cast("string"))).alias("contributor_key"),
        F.lit("Bot").alias("contributor_type"),
        F.lit(7).cast("bigint").alias("github_id"),
        F.concat(F.lit("login"), (F.col("id") % 5).cast("string")).alias("login"),
        F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id")).alias("activity_at"),
    ).repartition(16)
    dim = {r["contributor_key"]: r for r in contributors.dim_contributors(rows).collect()}
    assert dim["hot"]["review_count"] == n // 3
    assert dim["hot"]["login"] == f"login{(n - 3) % 5}"
    assert sum(r["review_count"] for r in dim.values()) == n


def test_landed_pages_and_documents_parse_once(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    for name in ("prs_updated_since", "issue_feed_without_prs", "pr_detail_overlay"):
        plan = _plan(getattr(jobs, name)(spark, d))
        assert "get_json_object" not in plan and "json_object_keys" not in plan, name
    # One parse of each page and one of each listed document.
    assert _plan(jobs.prs_updated_since(spark, d)).count("from_json(") == 2


def test_distributions_do_not_parse_payloads_again(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    for name in ("bug_resolution_density", "bug_resolution_profile", "pr_size_histogram", "review_wait_density"):
        assert "from_json(" not in _plan(getattr(jobs, name)(spark, d)), name
