"""Plain-Python restatements of the landed-page rules, for checking the jobs."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.parquet as pq

SINCE = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
LOAD_TIME = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
DETAIL_KEYS = (
    "additions", "deletions", "changed_files", "mergeable", "mergeable_state", "auto_merge",
    "commits", "comments", "review_comments",
)


def rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pylist()


def canon(doc) -> str:
    if isinstance(doc, str):
        doc = json.loads(doc)
    return json.dumps(doc, sort_keys=True)


def ts(text):
    if text is None:
        return None
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00"))


def elements(page_rows, *keys):
    out = []
    for r in page_rows:
        try:
            arr = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(arr, list):
            continue
        for i, e in enumerate(arr):
            out.append(({k: r[k] for k in keys}, i, e))
    return out


def latest_details(detail_rows):
    best = {}
    for r in detail_rows:
        n = r["number"]
        if n not in best or r["fetched_at"] > best[n]["fetched_at"]:
            best[n] = r
    return {n: json.loads(r["body"]) for n, r in best.items()}


def pr_rows(data_dir):
    details = latest_details(rows(data_dir, "pr_details"))
    out = []
    for _, _, e in elements(rows(data_dir, "pr_pages"), "page_id"):
        u = ts(e.get("updated_at"))
        if u is None or u < SINCE:
            continue
        doc = dict(e)
        det = details.get(e.get("number"))
        if det is not None:
            for k in DETAIL_KEYS:
                if k in det:
                    doc[k] = det[k]
        out.append((str(e["id"]), canon(doc)))
    return out


def issue_rows(data_dir):
    out = []
    for _, _, e in elements(rows(data_dir, "issue_pages"), "page_id"):
        if "pull_request" in e:
            continue
        u = ts(e.get("updated_at"))
        if u is None or u < SINCE:
            continue
        out.append((str(e["id"]), canon(e)))
    return out


def commit_rows(data_dir):
    out = []
    for _, _, e in elements(rows(data_dir, "commit_pages"), "page_id"):
        c = ts(((e.get("commit") or {}).get("committer") or {}).get("date"))
        if c is None or c < SINCE:
            continue
        out.append((e["sha"], canon(e)))
    return out


def review_rows(data_dir):
    kept = {json.loads(p)["number"] for _, p in pr_rows(data_dir)}
    out = []
    for keys, _, e in elements(rows(data_dir, "review_pages"), "pr_number", "page"):
        if keys["pr_number"] not in kept:
            continue
        doc = dict(e)
        doc["pr_number"] = keys["pr_number"]
        out.append((str(e["id"]), str(keys["pr_number"]), canon(doc)))
    return out


def merge_newest(stored, landed):
    """stored/landed: lists of (id, payload text). Returns id -> (source, canon payload)."""
    best = {}
    for source, items in (("stored", stored), ("landed", landed)):
        rank = 1 if source == "landed" else 0
        for i, p in items:
            u = ts(json.loads(p).get("updated_at"))
            key = (u is not None, u or dt.datetime.min.replace(tzinfo=dt.timezone.utc), rank, p)
            if i not in best or key > best[i][0]:
                best[i] = (key, source, p)
    return {i: (s, canon(p)) for i, (_, s, p) in best.items()}
