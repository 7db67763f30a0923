"""Known answers on the hand-made repository."""

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from devpulse.models import Models
from devpulse.session import prepare
from tests.golden import raw_tables

D = dt.date
T = dt.datetime


def _models(spark):
    prepare(spark)
    return Models(raw_tables(spark))


def _md5(s):
    return hashlib.md5(s.encode()).hexdigest()


def test_pr_fact_durations_and_sizes(spark):
    rows = {
        r["pr_number"]: r
        for r in _models(spark).fct_pull_requests.collect()
    }
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7]
    expect = {
        1: (1, 0, "small"),
        2: (0, 0, "small"),
        3: (4, 0, "small"),
        4: (2, 0, "medium"),
        5: (960, 40, "medium"),
        6: (10, 0, "large"),
        7: (None, None, "large"),
    }
    for n, (hours, days, size) in expect.items():
        r = rows[n]
        assert (r["cycle_time_hours"], r["cycle_time_days"], r["pr_size"]) == (hours, days, size), n
    assert rows[1]["time_to_first_review_hours"] == 1
    assert rows[5]["time_to_first_review_hours"] == 24
    assert rows[7]["time_to_first_review_hours"] == 25
    assert rows[6]["time_to_first_review_hours"] is None
    assert rows[5]["total_review_count"] == 3
    assert rows[6]["total_review_count"] == 1
    assert [rows[n]["total_review_count"] for n in (2, 3, 4)] == [None, None, None]
    # First bot review of PR 5 at 08:05 UTC is 10:05 in Amsterdam summer time.
    assert rows[5]["first_bot_review_at"] == T(2025, 7, 1, 10, 5)
    # PR 3 was created on 1 January, local time.
    assert rows[3]["created_at"] == T(2025, 1, 1, 0, 30)


def test_kpi_cycle_time(spark):
    got = [tuple(r) for r in _models(spark).kpi_cycle_time.collect()]
    assert got == [
        (D(2025, 7, 1), "medium", 1, 960.0, 960.0),
        (D(2025, 7, 1), "large", 1, None, 10.0),
        (D(2025, 3, 1), "medium", 1, 2.0, 2.0),
        (D(2025, 1, 1), "small", 2, 2.5, 2.5),
    ]


def test_kpi_time_to_first_review(spark):
    got = [tuple(r) for r in _models(spark).kpi_time_to_first_review.collect()]
    assert got == [(D(2025, 7, 1), 2, 24.5, 0.5), (D(2025, 1, 1), 1, 1.0, 1.0)]


def test_issue_fact_buckets(spark):
    rows = {r["issue_number"]: r for r in _models(spark).fct_issues.collect()}
    assert sorted(rows) == list(range(11, 19))
    expect = {
        11: (24, 1, "within_24h"),
        12: (180, 7, "within_7_days"),
        13: (181, 8, "within_14_days"),
        14: (720, 30, "within_30_days"),
        15: (744, 31, "over_30_days"),
        16: (None, None, "open"),
        17: (2, 0, "within_24h"),
        18: (2, 0, "within_24h"),
    }
    for n, e in expect.items():
        r = rows[n]
        assert (r["hours_to_close"], r["days_to_close"], r["resolution_bucket"]) == e, n
    assert rows[18]["is_bug"] is False
    assert rows[16]["is_completed"] is False and rows[16]["is_open"] is True


def test_bug_kpis(spark):
    m = _models(spark)
    assert [tuple(r) for r in m.kpi_bug_resolution_time.collect()] == [
        (D(2025, 1, 1), 5, 181.0, 369.8, 0.4)
    ]
    buckets = {(r[0], r[1]): r[2] for r in m.kpi_bug_resolution_buckets.collect()}
    assert buckets == {
        (D(2025, 1, 6), b): 1
        for b in ("within_24h", "within_7_days", "within_14_days", "within_30_days",
                  "over_30_days", "open")
    }


def counts(r):
    return (
        r["pull_request_count"], r["issue_count"], r["assigned_issue_count"],
        r["review_count"], r["commit_count"], r["commits_committed_count"],
    )


def test_contributor_dimension(spark):
    dim = {r["contributor_key"]: r for r in _models(spark).dim_contributors.collect()}
    ann, bo, bot = dim[_md5("1")], dim[_md5("2")], dim[_md5("9")]
    assert ann["login"] == "ann2" and counts(ann) == (5, 8, 0, 0, 1, 0)
    assert (ann["first_activity_at"], ann["last_activity_at"]) == (
        T(2025, 1, 6, 10, 0), T(2025, 9, 1, 0, 0)
    )
    assert bo["login"] == "bo" and counts(bo) == (3, 0, 1, 4, 0, 1)
    assert (bo["first_activity_at"], bo["last_activity_at"]) == (
        T(2024, 12, 31, 23, 30), T(2025, 9, 2, 0, 0)
    )
    assert bot["login"] == "ci[bot]" and counts(bot) == (1, 1, 0, 2, 0, 0)
    email = dim[_md5("email_a@example.com")]
    assert email["login"] is None and counts(email) == (0, 0, 0, 0, 1, 0)
    login = dim[_md5("login_42")]
    assert login["login"] == "42" and counts(login) == (0, 0, 0, 0, 0, 1)
    assert len(dim) == 5
    assert _md5("42") == "a1d0c6e83f027327d8461063f4ac58a6"
    assert _md5("login_42") == "7a3de0431419c150f72fa52e49a9be5c"


def test_flags_follow_counts(spark):
    dim = _models(spark).dim_contributors
    bad = dim.filter(
        (F.col("is_reviewer") != (F.col("review_count") > 0))
        | (F.col("is_pr_author") != (F.col("pull_request_count") > 0))
    )
    assert bad.count() == 0
