"""Landed pages to raw tables, checked against plain-Python rules on real files."""

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from devpulse import jobs
from devpulse.plans import upsert
from devpulse.sources import landed
from tests import brute

DATASETS = ("sf0.001", "odd", "sf0.1")


def _canon_rows(df, *cols):
    out = []
    for r in df.collect():
        vals = [r[c] for c in cols]
        out.append(tuple(brute.canon(v) if c == "payload" else v for c, v in zip(cols, vals)))
    return Counter(out)


@pytest.mark.parametrize("dataset", DATASETS)
def test_landed_pr_documents_keep_every_element(spark, data_root, dataset):
    d = os.path.join(data_root, dataset)
    got = jobs.landed_pr_documents(spark, d)
    expect = brute.elements(brute.rows(d, "pr_pages"), "page_id")
    assert got.count() == len(expect)
    docs = Counter(
        (r["page_id"], r["position"], brute.canon(r["document"])) for r in got.collect()
    )
    assert docs == Counter((k["page_id"], i, brute.canon(e)) for k, i, e in expect)


@pytest.mark.parametrize("dataset", DATASETS)
def test_extract_load_pull_requests_overlays_details(spark, data_root, dataset):
    d = os.path.join(data_root, dataset)
    got = _canon_rows(jobs.extract_load_pull_requests(spark, d), "id", "payload")
    assert got == Counter(brute.pr_rows(d))


@pytest.mark.parametrize("dataset", DATASETS)
def test_extract_load_issues_commits_reviews(spark, data_root, dataset):
    d = os.path.join(data_root, dataset)
    issues = jobs.extract_load_issues(spark, d)
    assert _canon_rows(issues, "id", "payload") == Counter(brute.issue_rows(d))
    assert all("pull_request" not in json.loads(r["payload"]) for r in issues.collect())
    commits = jobs.extract_load_commits(spark, d)
    assert _canon_rows(commits, "sha", "payload") == Counter(brute.commit_rows(d))
    reviews = jobs.extract_load_reviews(spark, d)
    assert _canon_rows(reviews, "id", "pr_number", "payload") == Counter(brute.review_rows(d))


@pytest.mark.parametrize("dataset", DATASETS)
def test_upsert_pull_requests_and_issues(spark, data_root, dataset):
    d = os.path.join(data_root, dataset)
    for job, table, landed in (
        (jobs.upsert_raw_pull_requests, "pull_requests", brute.pr_rows(d)),
        (jobs.upsert_raw_issues, "issues", brute.issue_rows(d)),
    ):
        stored = [(r["id"], r["payload"]) for r in brute.rows(d, table)]
        expect = brute.merge_newest(stored, landed)
        got = {r["id"]: (r["source"], brute.canon(r["payload"])) for r in job(spark, d).collect()}
        assert got == expect


def _by_id(df):
    return {r["id"]: brute.canon(r["payload"]) for r in df.collect()}


def test_upsert_twice_changes_nothing(spark, data_root):
    d = os.path.join(data_root, "odd")
    raw = jobs.models(spark, d).raw
    landed = upsert.landed_pull_requests(jobs.landed(spark, d), brute.LOAD_TIME)
    once = upsert.merge_newest(raw.pull_requests, landed)
    twice = upsert.merge_newest(once, landed)
    assert _by_id(once) == _by_id(twice)


def test_upsert_commits_never_changes_stored(spark, data_root):
    d = os.path.join(data_root, "odd")
    merged = jobs.upsert_raw_commits(spark, d)
    stored = {}
    for x in brute.rows(d, "commits"):
        stored[x["sha"]] = max(stored.get(x["sha"], ""), x["payload"])
    for r in merged.filter(F.col("source") == "stored").collect():
        assert r["payload"] == stored[r["sha"]]
    landed_shas = {r["sha"] for r in merged.filter(F.col("source") == "landed").collect()}
    assert not (landed_shas & set(stored))


def test_missing_id_fails_and_keeps_previous_table(spark, data_root):
    from devpulse.plans import extract
    from devpulse.sources.raw import Landed

    d = os.path.join(data_root, "sf0.001")
    wh = jobs.warehouse(spark, d + "/missing-id-check")
    ld = jobs.landed(spark, d)
    first = extract.load_pull_requests(wh, ld, brute.LOAD_TIME).count()
    # A made-up page whose only document has no id.
    bad_page = spark.createDataFrame(
        [(1, brute.LOAD_TIME, json.dumps([{"number": 1, "updated_at": "2025-06-01T00:00:00Z"}]))],
        "page_id bigint, fetched_at timestamp, body string",
    )
    broken = Landed(bad_page.unionByName(ld.pr_pages), ld.pr_details, ld.review_pages,
                    ld.issue_pages, ld.commit_pages)
    with pytest.raises(Exception):
        extract.load_pull_requests(wh, broken, brute.LOAD_TIME)
    assert wh.table("raw", "pull_requests").count() == first


@pytest.mark.parametrize("dataset", DATASETS)
def test_unreadable_pages_are_quarantined(spark, data_root, dataset):
    d = os.path.join(data_root, dataset)
    jobs.extract_load_pull_requests(spark, d)
    got = {r["page_id"] for r in jobs.warehouse(spark, d).table("raw", "quarantine_pr_pages").collect()}
    expect = set()
    for r in brute.rows(d, "pr_pages"):
        try:
            ok = isinstance(json.loads(r["body"]), list)
        except ValueError:
            ok = False
        if not ok:
            expect.add(r["page_id"])
    assert got == expect


def test_only_whole_json_arrays_count_as_pages(spark):
    readable = ["[]", "[1]", ' [ {"id": 1} , null ]\n', '[{"a": "]"}, "x", [2]]']
    broken = [  # made up for the test
        '[{"id":1}]} trailing', '[{"id":1}],"x":2', "[1],[2]", '[{"id":1}', '{"id":1}', "null", "7", '"[]"', "", "]", "[1] x", '[1],["d41d8cd98f00b204e9800998ecf8427e"]', None,
    ]
    pages = spark.createDataFrame(list(enumerate(readable + broken)), "page_id long, body string").withColumn("fetched_at", F.current_timestamp())
    assert {r.page_id for r in pages.filter(landed.is_readable("body")).collect()} == set(range(len(readable)))
    assert landed.page_elements(pages, "page_id").groupBy("page_id").count().orderBy("page_id").collect() == [(1, 1), (2, 2), (3, 3)]
    assert landed.unreadable_pages(pages, "page_id").count() == len(broken)


def test_odd_details_and_one_parse_of_each(spark):
    """Documents and details are made up for the test: repeated, unreadable, without a number, with null values."""
    docs = [(1, '{"additions": 5, "title": "a"}')] * 2 + [(n, '{"additions": 5, "title": "a"}') for n in (2, 3, 4, None)]
    details = [(1, 1, '{"additions": 6}'), (1, 2, '{"additions": 7, "title": "b"}'), (2, 1, '{"additions": null}'), (3, 1, '{"addi'), (3, 0, "{}")]
    over = landed.overlay_details(
        spark.createDataFrame(docs, "pr_number int, element string"),
        spark.createDataFrame(details, "number long, fetched_at int, body string"),
    )
    got = Counter((r.pr_number, *(json.loads(r.payload)[k] for k in ("additions", "title"))) for r in over.collect())
    assert got == Counter({(1, 7, "a"): 2, (2, None, "a"): 1, (3, 5, "a"): 1, (4, 5, "a"): 1, (None, 5, "a"): 1})
    # One parse of the document and one of the detail.
    assert over.select("payload")._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 2
