"""A small hand-made repository with known answers.

All rows are made up for the tests: accounts, PRs, reviews, issues and
commits are invented to sit exactly on the boundaries the models must get
right (hour boundaries, local midnights, daylight saving, size limits).
"""

from __future__ import annotations

import datetime as dt
import json

from devpulse.sources.raw import Raw

LOADED = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)

ANN = {"id": 1, "login": "ann", "type": "User"}
BO = {"id": 2, "login": "bo", "type": "User"}
BOT = {"id": 9, "login": "ci[bot]", "type": "Bot"}


def _pr(number, user, created, merged, additions, deletions, draft=False):
    doc = {
        "id": number,
        "number": number,
        "state": "closed" if merged else "open",
        "draft": draft,
        "created_at": created,
        "updated_at": merged or created,
        "closed_at": merged,
        "merged_at": merged,
        "user": user,
        "deletions": deletions,
    }
    if additions is not None:
        doc["additions"] = additions
    else:
        doc["additions"] = None
    return doc


PULL_REQUESTS = [
    _pr(1, ANN, "2025-01-10T10:59:00Z", "2025-01-10T11:01:00Z", 30, 20),
    _pr(2, ANN, "2025-01-10T10:01:00Z", "2025-01-10T10:59:00Z", 1, 0),
    _pr(3, BO, "2024-12-31T23:30:00Z", "2025-01-01T03:30:00Z", 5, 5),
    _pr(4, BO, "2025-03-30T00:30:00Z", "2025-03-30T02:30:00Z", 51, 0),
    _pr(5, ANN, "2025-07-01T08:00:00Z", "2025-08-10T08:00:00Z", 200, 50),
    _pr(6, ANN, "2025-07-02T08:00:00Z", "2025-07-02T18:00:00Z", 251, 0),
    _pr(7, BO, "2025-07-03T08:00:00Z", None, None, 3),
    _pr(8, ANN, "2025-07-04T08:00:00Z", None, 1, 1, draft=True),
    _pr(9, BOT, "2025-07-05T08:00:00Z", None, 1, 1),
]

REVIEWS = [
    (101, 1, BO, "2025-01-10T11:00:00Z"),
    (102, 5, BOT, "2025-07-01T08:05:00Z"),
    (103, 5, BO, "2025-07-02T08:59:00Z"),
    (104, 5, BO, None),
    (105, 6, BOT, "2025-07-02T09:00:00Z"),
    (106, 7, BO, "2025-07-04T09:00:00Z"),
]


def _issue(number, closed, reason, user=ANN, labels=("Bug",), assignee=None):
    return {
        "id": number,
        "number": number,
        "state": "closed" if closed else "open",
        "state_reason": reason,
        "created_at": "2025-01-06T10:00:00Z",
        "updated_at": closed or "2025-01-06T10:00:00Z",
        "closed_at": closed,
        "user": user,
        "assignee": assignee,
        "labels": [{"name": n} for n in labels],
    }


ISSUES = [
    _issue(11, "2025-01-07T10:59:00Z", "completed"),
    _issue(12, "2025-01-13T22:30:00Z", "completed"),
    _issue(13, "2025-01-13T23:30:00Z", "completed"),
    _issue(14, "2025-02-05T10:00:00Z", "completed"),
    _issue(15, "2025-02-06T10:00:00Z", "completed"),
    _issue(16, None, None, assignee=BO),
    _issue(17, "2025-01-06T12:00:00Z", "not_planned"),
    _issue(18, "2025-01-06T12:00:00Z", "completed", labels=("bug",)),
    _issue(19, None, None, user=BOT),
]

COMMITS = [
    {
        "sha": "c1",
        "commit": {
            "message": "first",
            "author": {"email": "ann@example.com", "date": "2025-09-01T00:00:00Z"},
            "committer": {"email": "bo@example.com", "date": "2025-09-02T00:00:00Z"},
        },
        "author": {"id": 1, "login": "ann2", "type": "User"},
        "committer": BO,
    },
    {
        "sha": "c2",
        "commit": {
            "message": "second",
            "author": {"email": "a@example.com", "date": "2025-02-01T00:00:00Z"},
            "committer": {"email": None, "date": "2025-02-02T00:00:00Z"},
        },
        "author": None,
        "committer": {"login": "42", "type": "User"},
    },
]


def raw_tables(spark, prs=PULL_REQUESTS, reviews=REVIEWS, issues=ISSUES, commits=COMMITS) -> Raw:
    pr_rows = [(str(p["id"]) if p["id"] is not None else None, json.dumps(p), LOADED) for p in prs]
    review_rows = [
        (
            str(i),
            str(n),
            json.dumps({"id": i, "pr_number": n, "user": u, "state": "APPROVED", "submitted_at": t}),
            LOADED,
        )
        for i, n, u, t in reviews
    ]
    issue_rows = [(str(d["id"]), json.dumps(d), LOADED) for d in issues]
    commit_rows = [(c["sha"], json.dumps(c), LOADED) for c in commits]
    return Raw(
        pull_requests=spark.createDataFrame(
            pr_rows, "id string, payload string, _extracted_at timestamp"
        ),
        reviews=spark.createDataFrame(
            review_rows, "id string, pr_number string, payload string, _extracted_at timestamp"
        ),
        issues=spark.createDataFrame(issue_rows, "id string, payload string, _extracted_at timestamp"),
        commits=spark.createDataFrame(commit_rows, "sha string, payload string, _extracted_at timestamp"),
    )
