"""Invariants: counts add up, shares stay in range, results ignore partitioning."""

import datetime as dt
import os

from pyspark.sql import functions as F

from devpulse import jobs
from devpulse.models import Models
from devpulse.operators import kpis, reports
from devpulse.sources.raw import Raw


def test_kpi_counts_sum_to_their_fact_rows(spark, data_root):
    m = jobs.models(spark, os.path.join(data_root, "sf0.01"))
    total = m.kpi_cycle_time.agg(F.sum("merged_pr_count")).first()[0]
    assert total == kpis.cycle_time_rows(m.fct_pull_requests).count()
    buckets = m.kpi_bug_resolution_buckets.agg(F.sum("bug_count")).first()[0]
    assert buckets == kpis.bug_bucket_rows(m.fct_issues).count()
    for kpi, share in (
        (m.kpi_time_to_first_review, "pct_reviewed_within_24h"),
        (m.kpi_bug_resolution_time, "pct_resolved_within_7d"),
    ):
        assert kpi.filter((F.col(share) < 0) | (F.col(share) > 1)).count() == 0


def test_bucket_pivot_rows_sum_to_weekly_totals(spark, data_root):
    m = jobs.models(spark, os.path.join(data_root, "sf0.01"))
    pivot = reports.bug_bucket_pivot(m.kpi_bug_resolution_buckets, dt.date(2026, 3, 1))
    totals = {r[0]: r[1] for r in m.kpi_bug_resolution_buckets.groupBy("creation_week").agg(F.sum("bug_count")).collect()}
    cols = ["within_24h", "within_7_days", "within_14_days", "within_30_days", "over_30_days", "still_open"]
    for r in pivot.collect():
        assert sum(r[c] for c in cols) == totals[r["creation_week"]]


def test_results_do_not_depend_on_partitioning(spark, data_root):
    d = os.path.join(data_root, "odd")
    base = Raw.load(spark, d)
    shuffled = Raw(*(base.table(t).repartition(13) for t in ("pull_requests", "reviews", "issues", "commits")))
    a, b = Models(base), Models(shuffled)
    for name in ("kpi_cycle_time", "kpi_bug_resolution_time", "dim_contributors"):
        assert sorted(map(tuple, getattr(a, name).collect())) == sorted(map(tuple, getattr(b, name).collect()))
