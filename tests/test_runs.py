"""Whole runs: reruns, restarts, the analysis report and schema drift."""

import datetime as dt
import json
import os
from collections import Counter

import pytest

from devpulse import jobs
from devpulse.config import Settings
from devpulse.models import Models
from devpulse.operators import drift
from devpulse.plans import extract, refresh, report, transform
from devpulse.schemas import LANDED_FILES
from devpulse.session import prepare, shared_dir
from devpulse.sources.raw import LANDED_TABLES, RAW_TABLES, Landed, Raw
from devpulse.sources.tables import Warehouse
from tests import brute, golden


def _fresh_warehouse(spark, tag):
    root = f"{shared_dir(spark)}/test-runs/{tag}-{os.getpid()}-{dt.datetime.now().timestamp():.0f}"
    return Warehouse(spark, root, f"devpulse_test_{tag}_{os.getpid()}")


def _hashable(v):
    return tuple(v) if isinstance(v, list) else v


def _rows(df):
    return Counter(tuple(_hashable(x) for x in r) for r in df.collect())


def test_build_twice_gives_equal_tables(spark, data_root):
    d = os.path.join(data_root, "odd")
    prepare(spark)
    raw = Raw.load(spark, d)
    wh = _fresh_warehouse(spark, "build")
    first = _rows(transform.build_all_models(spark, raw, wh))
    tables = {n: _rows(wh.table(layer, n)) for n, layer in transform.TABLES}
    second = _rows(transform.build_all_models(spark, raw, wh))
    assert first == second
    assert {n: _rows(wh.table(layer, n)) for n, layer in transform.TABLES} == tables


def _canon_table(df):
    cols = df.columns
    return Counter(
        tuple(brute.canon(r[c]) if c == "payload" else r[c] for c in cols) for r in df.collect()
    )


def test_extraction_stopped_part_way_then_rerun(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    landed = jobs.landed(spark, d)
    clean = _fresh_warehouse(spark, "clean")
    extract.extract_load_all(spark, clean, landed, brute.LOAD_TIME)
    stopped = _fresh_warehouse(spark, "stopped")
    extract.create_raw_tables(stopped)
    extract.load_pull_requests(stopped, landed, brute.LOAD_TIME)
    extract.extract_load_all(spark, stopped, landed, brute.LOAD_TIME)
    for t in RAW_TABLES:
        assert _canon_table(stopped.table("raw", t)) == _canon_table(clean.table("raw", t)), t


def test_report_tables_equal_standalone_reports(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    prepare(spark)
    wh = _fresh_warehouse(spark, "report")
    listing = report.notebook_report(spark, Raw.load(spark, d), wh, dt.date(2026, 3, 1))
    names = {r["report"] for r in listing.collect()}
    assert len(names) == 19
    for name in ("pr_size_histogram", "review_wait_profile", "bug_bucket_pivot", "label_frequency"):
        assert _rows(wh.table("reports", name)) == _rows(getattr(jobs, name)(spark, d)), name


def test_drift_reports_planted_changes(spark):
    prepare(spark)
    prs = [dict(p) for p in golden.PULL_REQUESTS]
    prs[0]["number"] = "1"  # a number sent as text, made up for the test
    prs[1]["brand_new_field"] = True
    prs[1]["labels"] = [{"name": "Bug", "shade": "red"}, {"name": 3}]
    prs[1]["head"] = {"ref": "x", "repo": {"owner": {"plan": {"seats": 1}}}}
    raw = golden.raw_tables(spark, prs=prs)
    out = drift.schema_drift_report(spark, {"pull_requests": raw.pull_requests})
    got = {(r["field"], r["status"]) for r in out.collect()}
    assert ("number", "retyped") in got
    assert ("brand_new_field", "added") in got
    assert ("title", "missing") in got
    assert {("labels[].shade", "added"), ("labels[].name", "retyped"), ("head.repo.owner.plan.seats", "added")} <= got
    assert ("created_at", "retyped") not in got
    row = [r for r in out.collect() if r["field"] == "number"][0]
    assert row["observed_kinds"] == ["BIGINT", "STRING"] and row["documents"] == len(prs)
    assert json.loads(raw.pull_requests.first()["payload"])["number"] == "1"


def test_newly_landed_pull_request_reaches_a_kpi(spark):
    prepare(spark)
    wh = _fresh_warehouse(spark, "refresh")
    seed = golden.raw_tables(spark)
    doc = dict(golden.PULL_REQUESTS[0]) | {  # made up for the test
        "id": 999_001, "number": 999_001, "state": "closed", "draft": False, "additions": 1, "deletions": 1,
        "user": {"id": 5, "login": "newcomer", "type": "User"},
        "created_at": "2026-02-10T10:00:00Z", "updated_at": "2026-02-11T10:00:00Z",
        "closed_at": "2026-02-11T10:00:00Z", "merged_at": "2026-02-11T10:00:00Z",
    }
    when = dt.datetime(2026, 2, 12, tzinfo=dt.timezone.utc)
    pages = {t: spark.createDataFrame([], LANDED_FILES[t]) for t in LANDED_TABLES}
    pages["pr_pages"] = spark.createDataFrame([(1, when, json.dumps([doc]))], LANDED_FILES["pr_pages"])
    for _ in range(2):
        out = refresh.refresh_warehouse(spark, wh, seed, Landed(**pages))
        got = [r for r in out.collect() if r["kpi"] == "kpi_cycle_time" and r["period_start"] == dt.date(2026, 2, 1)]
        assert got and all(r["category"].lower().startswith("s") for r in got)
        assert wh.table("raw", "pull_requests").count() == seed.pull_requests.count() + 1
    # A process whose catalog knows nothing, and for which nothing has landed, finds every merged row.
    wh.spark.sql(f"DROP TABLE {wh.qualified('raw', 'pull_requests')}")
    pages["pr_pages"] = spark.createDataFrame([], LANDED_FILES["pr_pages"])
    later = Warehouse(spark, wh.root, wh.namespace)
    refresh.refresh_warehouse(spark, later, seed, Landed(**pages))
    assert later.table("raw", "pull_requests").filter("id = '999001' and source = 'landed'").count() == 1


def test_freshness_follows_the_reporting_time(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    later = Settings(as_of=dt.datetime(2036, 3, 1, tzinfo=dt.timezone.utc))
    assert _rows(jobs.source_freshness(spark, d)) != _rows(jobs.source_freshness(spark, d, later))


def test_table_with_changed_columns_survives_a_stop(spark):
    wh = _fresh_warehouse(spark, "columns")
    wh.publish_table(spark.range(3), "marts", "numbers")
    with pytest.MonkeyPatch.context() as stopped:
        stopped.setattr(type(spark.catalog), "createTable", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            wh.publish_table(spark.range(5).withColumnRenamed("id", "n"), "marts", "numbers")
    assert wh.table("marts", "numbers").count() == 3
    assert wh.publish_table(spark.range(5).withColumnRenamed("id", "n"), "marts", "numbers").columns == ["n"]
    assert wh.tables("marts") == ["numbers"]


def test_views_of_two_data_folders_stay_apart(spark, data_root):
    """Each warehouse has views of its own, equal to the models; over files and over given rows."""
    prepare(spark)
    raws = {"files": Raw.load(spark, os.path.join(data_root, "sf0.001")), "rows": golden.raw_tables(spark)}
    built = {tag: (raw, _fresh_warehouse(spark, f"views_{tag}")) for tag, raw in raws.items()}
    for raw, wh in built.values():
        transform.publish_views(raw, wh)
    for raw, wh in built.values():
        for name, layer, _ in transform.VIEWS:
            assert _rows(wh.table(layer, name)) == _rows(getattr(Models(raw), name)), name
            assert not spark.catalog.tableExists(name)


def test_upserts_in_place_keep_where_rows_came_from(spark, data_root):
    d = os.path.join(data_root, "odd")
    for job in (jobs.upsert_raw_commits, jobs.upsert_raw_reviews):
        assert _rows(job(spark, d)) == _rows(job(spark, d))
