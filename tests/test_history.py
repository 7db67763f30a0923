"""The history of PR and issue versions, against plain Python."""

import json
import os
from dataclasses import replace

import pytest

from devpulse import jobs
from tests import brute


def _expected(data_dir):
    best = {}
    for kind, table, landed in (
        ("pull_request", "pull_requests", brute.pr_rows(data_dir)), ("issue", "issues", brute.issue_rows(data_dir)),
    ):
        stored = [(r["id"], r["payload"]) for r in brute.rows(data_dir, table)]
        for place, items in enumerate((stored, landed)):
            for i, payload in items:
                key = kind, i, brute.ts(json.loads(payload).get("updated_at"))
                best[key] = max(best.get(key, (place, payload)), (place, payload))
    times = {}
    for kind, i, at in best:
        times.setdefault((kind, i), []).append(at)
    out = {}
    for (kind, i, at), (_, payload) in best.items():
        doc = json.loads(payload)
        later = [t for t in times[kind, i] if t is not None and (at is None or t > at)]
        names = [x["name"] for x in doc.get("labels") or []]
        out[kind, i, at] = (min(later, default=None), doc.get("state"), doc.get("title"), names, brute.canon(doc))
    return out


def _utc(at):
    return at and at.astimezone(brute.dt.timezone.utc)


@pytest.mark.parametrize("dataset", ("sf0.001", "odd"))
def test_history_keeps_every_version_and_repeats_change_nothing(spark, data_root, dataset):
    d = os.path.join(data_root, dataset)
    expected = _expected(d)
    for _ in range(2):
        rows = jobs.snapshot_history(spark, d).collect()
        got = {
            (r.item_type, r.id, _utc(r.valid_from)): (_utc(r.valid_to), r.state, r.title, r.label_names, brute.canon(r.payload)) for r in rows
        }
        assert len(rows) == len(got) and got == expected
    newest = [r for r in rows if r.valid_to is None]
    assert len(newest) == len({(r.item_type, r.id) for r in rows})


def test_history_keeps_versions_that_are_no_longer_stored(spark, data_root):
    d = os.path.join(data_root, "odd")
    before = jobs.snapshot_history(spark, d).count()
    seed = jobs.models(spark, d).raw
    nothing = replace(seed, pull_requests=seed.pull_requests.limit(0), issues=seed.issues.limit(0))
    table = jobs.history.extend_history(jobs.live_warehouse(spark, d), nothing, jobs.landed(spark, d))
    assert table.count() == before
