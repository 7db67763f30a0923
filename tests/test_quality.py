"""Checks pass on the hand-made repository and each catches a planted defect."""

import datetime as dt
import json

from pyspark.sql import functions as F

from devpulse.models import Models
from devpulse.operators import quality, staging
from devpulse.schemas import RAW_ENVELOPES
from devpulse.session import prepare
from tests import golden

AS_OF = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _frames(m):
    return {
        n: getattr(m, n)
        for n in ("stg_pull_requests", "stg_reviews", "stg_issues", "stg_commits",
                  "contributors_spine", "dim_contributors", "fct_pull_requests", "fct_issues")
    }


def _results(spark, raw, models=None, as_of=AS_OF):
    m = Models(raw)
    frames = models or _frames(m)
    raws = {t: raw.table(t) for t in ("pull_requests", "reviews", "issues", "commits")}
    return {r["test_name"]: r for r in quality.test_results(frames, raws, as_of).collect()}


def test_clean_data_passes_all_26(spark):
    prepare(spark)
    res = _results(spark, golden.raw_tables(spark))
    assert len(res) == 26
    assert {r["status"] for r in res.values()} == {"pass"}


def test_null_key_fails_not_null(spark):
    prs = [dict(p) for p in golden.PULL_REQUESTS]
    prs[0]["id"] = None
    res = _results(spark, golden.raw_tables(spark, prs=prs))
    assert res["not_null__stg_pull_requests__pr_id"]["failures"] == 1


def test_repeated_review_fails_unique(spark):
    res = _results(spark, golden.raw_tables(spark, reviews=golden.REVIEWS + golden.REVIEWS[:1]))
    assert res["unique__stg_reviews__review_id"]["status"] == "fail"


def test_unknown_state_fails_accepted_values(spark):
    prs = [dict(p) for p in golden.PULL_REQUESTS]
    prs[0]["state"] = "merged"
    res = _results(spark, golden.raw_tables(spark, prs=prs))
    assert res["accepted_values__stg_pull_requests__pr_state"]["failures"] == 1


def test_missing_author_fails_relationships(spark):
    raw = golden.raw_tables(spark)
    frames = _frames(Models(raw))
    frames["dim_contributors"] = frames["dim_contributors"].filter(
        F.col("contributor_key") != F.md5(F.lit("1"))
    )
    res = _results(spark, raw, models=frames)
    assert res["relationships__fct_pull_requests__author_contributor_key"]["failures"] == 4
    assert res["relationships__fct_issues__author_contributor_key"]["failures"] == 8


def test_merge_before_creation_fails_time_order(spark):
    prs = [dict(p) for p in golden.PULL_REQUESTS]
    prs[5]["created_at"], prs[5]["merged_at"] = prs[5]["merged_at"], prs[5]["created_at"]
    res = _results(spark, golden.raw_tables(spark, prs=prs))
    assert res["merged_before_created__stg_pull_requests__"]["failures"] == 1


def test_stale_load_warns(spark):
    res = _results(spark, golden.raw_tables(spark), as_of=golden.LOADED + dt.timedelta(days=31))
    assert res["freshness__pull_requests__"]["status"] == "warn"
    res = _results(spark, golden.raw_tables(spark), as_of=golden.LOADED + dt.timedelta(days=30))
    assert res["freshness__pull_requests__"]["status"] == "pass"


def test_fractional_count_fails_the_run(spark):
    import pytest

    prs = [dict(p) for p in golden.PULL_REQUESTS]
    prs[0]["additions"] = 1.5
    raw = golden.raw_tables(spark, prs=prs)
    with pytest.raises(Exception):
        Models(raw).stg_pull_requests.collect()
    assert json.loads(raw.pull_requests.first()["payload"])["additions"] == 1.5


def test_staging_is_as_fresh_as_its_raw_table(spark):
    """Rows made up for the test: without a document, without a load time, twice, and none at all."""
    prepare(spark)
    new, old = AS_OF - dt.timedelta(days=1), AS_OF - dt.timedelta(days=90)
    for rows in ([], [("1", "7", "{}", None)], [("1", "7", "{}", old)] * 2, [("1", "7", "{}", old), ("2", "7", None, new)]):
        raw = spark.createDataFrame(rows, RAW_ENVELOPES["reviews"])
        got = [quality.check_freshness({"reviews": x}, AS_OF).collect() for x in (raw, staging.stg_reviews(raw))]
        assert got[0] == got[1] and got[0][0].status == ("pass" if len(rows) == 2 and rows[1][3] == new else "warn")
