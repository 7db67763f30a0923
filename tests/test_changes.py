"""What an update run would change, against a comparison of collected rows."""

import os
from collections import Counter, defaultdict

import pytest

from devpulse import jobs
from devpulse.models import Models
from devpulse.plans import changes


def _plain(v):
    return tuple(v) if isinstance(v, list) else v


def _sets(df, key):
    columns = [c for c in df.columns if c not in ("_extracted_at", "payload")]
    rows, n = defaultdict(set), 0
    for r in df.select(*columns).collect():
        rows[tuple(r[k] for k in key)].add(tuple(_plain(r[c]) for c in columns))
        n += 1
    return n, rows


def test_changes_equal_a_comparison_of_all_rows(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    got = {r.model: tuple(r)[1:] for r in jobs.model_changes(spark, d).collect()}
    before = jobs.models(spark, d)
    after = Models(changes.merged_raw(before.raw, jobs.landed(spark, d)))
    assert set(got) == set(changes.MODEL_KEYS) and len(got) == 12
    for name in ("stg_pull_requests", "stg_reviews", "fct_issues", "dim_contributors", "kpi_cycle_time"):
        key = changes.MODEL_KEYS[name]
        (n, old), (m, new) = _sets(getattr(before, name), key), _sets(getattr(after, name), key)
        changed = sum(old[k] != new[k] for k in old.keys() & new.keys())
        assert got[name] == (n, m, len(new.keys() - old.keys()), len(old.keys() - new.keys()), changed), name


@pytest.mark.parametrize(
    ("before", "after", "expected"),
    [
        ([], [], (0, 0, 0, 0, 0)),
        ([(1, None), (1, None)], [(1, None)], (2, 1, 0, 0, 0)),  # a repeated row is no change
        ([(1, None), (2, ["a", "b"])], [(1, []), (2, ["b", "a"])], (2, 2, 0, 0, 2)),
        ([(None, ["a"]), (3, None)], [(None, ["a"]), (4, None)], (2, 2, 1, 1, 0)),
        ([(1, ["a"]), (1, ["b"])], [(1, ["a"])], (2, 1, 0, 0, 1)),
    ],
)
def test_odd_rows(spark, before, after, expected):
    old, new = (spark.createDataFrame(x, "k int, names array<string>") for x in (before, after))
    assert Counter(map(tuple, changes.compare_rows(old, new, ("k",)).collect())) == Counter([expected])


def test_merged_tables_have_nothing_left_to_change(spark, data_root):
    d = os.path.join(data_root, "odd")
    files = jobs.landed(spark, d)
    merged = changes.merged_raw(jobs.models(spark, d).raw, files)
    rows = changes.model_changes(Models(merged), Models(changes.merged_raw(merged, files))).collect()
    assert {tuple(r)[3:] for r in rows} == {(0, 0, 0)} and all(r.rows_before == r.rows_after for r in rows)
