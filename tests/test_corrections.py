"""Pages with text after the array, empty profiles, reviews loaded twice, drafts and long identity chains."""

import datetime as dt

import pytest

from devpulse.operators import reports, workload
from devpulse.operators.components import connected_components
from devpulse.sources.landed import page_elements


@pytest.mark.parametrize(("body", "n"), [('[{"id":1}]', 1), ("[]", 0), ('[{"id":1}] trailing', 0), ('[{"id":1}]]', 0), ('[{"id":1', 0), ("{}", 0)])
def test_a_page_counts_only_if_all_of_it_is_an_array(spark, body, n):
    pages = spark.createDataFrame([(1, dt.datetime(2026, 1, 1), body)], "page_id long, fetched_at timestamp, body string")
    assert page_elements(pages, "page_id").count() == n


def test_profiles_of_nothing_hold_nulls(spark, monkeypatch):
    empty = spark.createDataFrame([], "v double")
    monkeypatch.setattr(reports, "review_waits", lambda *_: empty)
    monkeypatch.setattr(reports, "bug_close_hours", lambda *_: empty)
    assert tuple(reports.review_wait_profile(empty).first()) == (0, None, None, None)
    assert tuple(reports.bug_resolution_profile(empty).first()) == (0, None, None, None, None)


def test_a_review_loaded_twice_counts_once(spark):
    at = dt.datetime(2025, 5, 1, 12)
    row = (7, "k", "ann", 3, at, "CHANGES_REQUESTED", "User")
    reviews = spark.createDataFrame(
        [row, row], "review_id long, reviewer_contributor_key string, reviewer_login string, pr_number int, submitted_at timestamp, review_state string, reviewer_type string"
    )
    assert workload.pr_review_rounds(reviews).first().human_reviews == 1
    assert workload.reviewer_load(reviews).first().review_count == 1


def test_long_chains_and_stars_form_one_component(spark):
    links = [(i, i + 1) for i in range(100, 130)] + [(1000, i) for i in range(1001, 1050)] + [(5, 5), (None, 6)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.label for r in found} == {i: 100 for i in range(100, 131)} | {i: 1000 for i in range(1000, 1050)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
