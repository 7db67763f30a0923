"""Continuous loads converge to the batch merge, whatever the batching and restarts."""

import os
import subprocess
import sys
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from devpulse import jobs
from devpulse.plans import upsert
from devpulse.sources.raw import Raw
from devpulse.streaming import landing
from tests import brute

FIRST_START = """
import sys
from pyspark.sql import SparkSession
from devpulse.streaming import landing
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
landing.arrived(spark, sys.argv[1], sys.argv[2], "pr_pages", "pr_details", max_files=1)
"""


def _split(data_dir, table, parts, reverse=False):
    t = pq.read_table(os.path.join(data_dir, f"{table}.parquet"))
    n = t.num_rows
    idx = list(range(n))[::-1] if reverse else list(range(n))
    size = max(1, -(-n // parts))
    return [t.take(pa.array(idx[i:i + size])) for i in range(0, n, size)]


def _land(folder, table, chunks, start):
    for k, chunk in enumerate(chunks):
        pq.write_table(chunk, os.path.join(folder, f"{table}-{start + k:03d}.parquet"))


def _canon(df):
    return {r["id"]: (r["source"], brute.canon(r["payload"])) for r in df.collect()}


def test_load_stopped_in_one_process_goes_on_in_another(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    jobs.prepare(spark)
    folder = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    raw = Raw.load(spark, d)
    pages = _split(d, "pr_pages", 3)
    details = _split(d, "pr_details", 4, reverse=True)
    # Details land first; most pages land after the first process has ended.
    _land(folder, "pr_details", details[:2], 0)
    _land(folder, "pr_pages", pages[:1], 0)
    subprocess.run([sys.executable, "-c", FIRST_START, folder, state], check=True, env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
    _land(folder, "pr_details", details[2:], 2)
    _land(folder, "pr_pages", pages[1:], 1)
    # A third start with nothing new changes nothing.
    for _ in range(2):
        files = landing.arrived(spark, folder, state, "pr_pages", "pr_details")
        assert files.pr_pages.count() == sum(p.num_rows for p in pages)
        assert files.pr_details.count() == sum(p.num_rows for p in details)
    assert _canon(upsert.merge_table("pull_requests", raw, files)) == _canon(
        upsert.merge_table("pull_requests", raw, jobs.landed(spark, d))
    )


def test_feed_stored_as_folder_of_part_files(spark, data_root):
    d = os.path.join(data_root, "odd")
    jobs.prepare(spark)
    folder = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    pages = jobs.landed(spark, d).issue_pages
    pages.repartition(3).write.parquet(f"{folder}/issue_pages.parquet")
    files = landing.arrived(spark, folder, state, "issue_pages")
    assert sorted(map(tuple, files.issue_pages.collect())) == sorted(map(tuple, pages.collect()))


def test_nothing_landed_yet(spark):
    folder = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    assert landing.arrived(spark, folder, state, "issue_pages").issue_pages.count() == 0


def test_page_with_a_document_without_id_is_not_recorded(spark):
    folder = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="stream-", dir="/tmp")

    def page(body):  # made up for the test
        df = spark.sql("SELECT 1L page_id, timestamp'2026-01-01' fetched_at").selectExpr("*", f"'{body}' body")
        pq.write_table(df.toArrow(), f"{folder}/issue_pages-1.parquet")

    page('[{"title": "x"}]')
    with pytest.raises(Exception, match="without id"):
        landing.arrived(spark, folder, state, "issue_pages")
    page('[{"id": 7, "title": "x"}]')
    assert landing.arrived(spark, folder, state, "issue_pages").issue_pages.count() == 1


def test_streaming_kpis_equal_those_of_a_refreshed_warehouse(spark, data_root):
    d = os.path.join(data_root, "odd")
    first = jobs.refresh_warehouse(spark, d).collect()
    assert sorted(map(str, jobs.refresh_warehouse(spark, d).collect())) == sorted(map(str, first))

    def measures(kpi, measure):
        return sorted((r["period_start"], r["category"], r["value"]) for r in first if (r["kpi"], r["measure"]) == (kpi, measure))

    weekly = jobs.streaming_bug_buckets(spark, d)
    count = next(c for c in weekly.columns if c not in ("creation_week", "resolution_bucket"))
    assert weekly.count() > 0
    assert measures("kpi_bug_resolution_buckets", count) == sorted(
        (r["creation_week"], r["resolution_bucket"], r[count]) for r in weekly.collect()
    )
    waits = jobs.streaming_review_kpi(spark, d)
    for c in waits.columns[1:]:
        assert measures("kpi_time_to_first_review", c) == sorted((r[0], "", r[c]) for r in waits.collect()), c
