"""Approximate answers stay inside their rank and error bounds."""

import math
import os

from pyspark.sql import functions as F

from devpulse import jobs
from devpulse.operators import contributors
from devpulse.operators.reports import pr_sizes


def _rank_ok(values, v, q, slack=0.01):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    return below <= math.ceil((q + slack) * n) and at_most >= math.floor((q - slack) * n)


def test_approx_cycle_time_medians(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    m = jobs.models(spark, d)
    exact = {(r[0], r[1]): r for r in jobs.kpi_cycle_time(spark, d).collect()}
    approx = jobs.approx_cycle_time_medians(spark, d).collect()
    assert len(approx) == len(exact)
    from devpulse.operators.kpis import cycle_time_rows

    groups = {}
    for r in cycle_time_rows(m.fct_pull_requests).select(
        "creation_month", "pr_size", "cycle_time_hours"
    ).collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    for r in approx:
        e = exact[(r[0], r[1])]
        assert r["merged_pr_count"] == e["merged_pr_count"]
        assert abs(r["mean_cycle_time_hours"] - e["mean_cycle_time_hours"]) < 1e-9
        if r["pr_size"] == "large":
            assert r["median_cycle_time_hours"] is None
        else:
            vals = groups[(r[0], r[1])]
            assert r["median_cycle_time_hours"] in vals
            assert _rank_ok(vals, r["median_cycle_time_hours"], 0.5)


def test_approx_pr_size_percentiles(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    m = jobs.models(spark, d)
    vals = [r[0] for r in pr_sizes(m.fct_pull_requests).collect()]
    rows = jobs.approx_pr_size_percentiles(spark, d).collect()
    assert [r["level"] for r in rows] == [25, 33, 50, 66, 75, 90, 95]
    lines = [r["lines"] for r in rows]
    assert lines == sorted(lines)
    for r in rows:
        assert float(r["lines"]) in vals
        assert _rank_ok(vals, r["lines"], r["level"] / 100)


def test_approx_distinct_contributors(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    act = contributors.keyed(jobs.models(spark, d).contributor_activity).filter(
        F.col("activity_at").isNotNull()
    )
    month = F.trunc(F.to_date("activity_at"), "month")
    exact = {
        (r[0], r[1]): r[2]
        for r in act.groupBy(month, "role").agg(F.countDistinct("contributor_key")).collect()
    }
    exact.update(
        {
            (r[0], "all"): r[1]
            for r in act.groupBy(month).agg(F.countDistinct("contributor_key")).collect()
        }
    )
    got = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_contributors_monthly(spark, d).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(0.05 * n, 0.5), (k, got[k], n)
