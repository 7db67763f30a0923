"""Declared payload schemas.

Leaves are read as text and cast afterwards under ANSI rules, so a number in
the wrong shape fails the run instead of silently becoming NULL. Only the
fields some model reads are declared; Catalyst prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()


def _struct(*names: str, **nested: T.DataType) -> T.StructType:
    fields = [T.StructField(n, S) for n in names]
    fields += [T.StructField(n, t) for n, t in nested.items()]
    return T.StructType(fields)


def ddl(kind: T.DataType) -> str:
    """A schema as SQL text, with every field name quoted."""
    if isinstance(kind, T.StructType):
        return f"struct<{', '.join(f'`{f.name}`: {ddl(f.dataType)}' for f in kind)}>"
    return f"array<{ddl(kind.elementType)}>" if isinstance(kind, T.ArrayType) else kind.simpleString()


ACCOUNT = _struct("id", "login", "type", "email")
LABELS = T.ArrayType(_struct("name"))
#: What PRs and issues have in common.
VERSION = _struct("state", "title", labels=LABELS)

PULL_REQUEST = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("number", S),
        T.StructField("html_url", S),
        T.StructField("state", S),
        T.StructField("title", S),
        T.StructField("draft", S),
        T.StructField("created_at", S),
        T.StructField("updated_at", S),
        T.StructField("closed_at", S),
        T.StructField("merged_at", S),
        T.StructField("merge_commit_sha", S),
        T.StructField("user", ACCOUNT),
        T.StructField("author_association", S),
        T.StructField("head", _struct("ref")),
        T.StructField("base", _struct("ref")),
        T.StructField("labels", LABELS),
        T.StructField("requested_reviewers", T.ArrayType(S)),
        T.StructField("commits", S),
        T.StructField("additions", S),
        T.StructField("deletions", S),
        T.StructField("changed_files", S),
        T.StructField("comments", S),
        T.StructField("review_comments", S),
        T.StructField("mergeable", S),
        T.StructField("mergeable_state", S),
    ]
)

REVIEW = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("pr_number", S),
        T.StructField("commit_id", S),
        T.StructField("state", S),
        T.StructField("html_url", S),
        T.StructField("submitted_at", S),
        T.StructField("user", ACCOUNT),
        T.StructField("author_association", S),
    ]
)

REACTIONS = _struct(
    "total_count", "+1", "-1", "laugh", "hooray", "confused", "heart", "rocket", "eyes"
)

ISSUE = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("number", S),
        T.StructField("title", S),
        T.StructField("state", S),
        T.StructField("state_reason", S),
        T.StructField("html_url", S),
        T.StructField("created_at", S),
        T.StructField("updated_at", S),
        T.StructField("closed_at", S),
        T.StructField("user", ACCOUNT),
        T.StructField("author_association", S),
        T.StructField("assignee", ACCOUNT),
        T.StructField("comments", S),
        T.StructField("reactions", REACTIONS),
        T.StructField("labels", LABELS),
    ]
)

SIGNATURE = _struct("name", "email", "date")

COMMIT = T.StructType(
    [
        T.StructField("sha", S),
        T.StructField("html_url", S),
        T.StructField(
            "commit",
            T.StructType(
                [
                    T.StructField("message", S),
                    T.StructField("author", SIGNATURE),
                    T.StructField("committer", SIGNATURE),
                ]
            ),
        ),
        T.StructField("author", ACCOUNT),
        T.StructField("committer", ACCOUNT),
    ]
)

COMMENT = T.StructType([T.StructField("created_at", S), T.StructField("user", ACCOUNT)])

TIMELINE_EVENT = T.StructType(
    [
        T.StructField("event", S),
        T.StructField("created_at", S),
        T.StructField("requested_reviewer", ACCOUNT),
    ]
)

# Keys a PR detail document contributes on top of a listed PR document.
DETAIL_KEYS = (
    "additions",
    "deletions",
    "changed_files",
    "mergeable",
    "mergeable_state",
    "auto_merge",
    "commits",
    "comments",
    "review_comments",
)

# Raw envelopes as stored: key columns, the JSON payload and the load time.
RAW_ENVELOPES = {
    "pull_requests": "id STRING, payload STRING, _extracted_at TIMESTAMP",
    "reviews": "id STRING, pr_number STRING, payload STRING, _extracted_at TIMESTAMP",
    "issues": "id STRING, payload STRING, _extracted_at TIMESTAMP",
    "commits": "sha STRING, payload STRING, _extracted_at TIMESTAMP",
}

# Conversations and state changes, stored like the raw tables but feeding reports only.
HISTORY_TABLES = {
    "issue_comments": "comment_id BIGINT, issue_number BIGINT, payload STRING, _extracted_at TIMESTAMP",
    "pr_timeline": "event_id BIGINT, pr_number BIGINT, payload STRING, _extracted_at TIMESTAMP",
}

# Landed files: one API page (or detail document) per row, body as JSON text.
LANDED_FILES = {
    "pr_pages": "page_id BIGINT, fetched_at TIMESTAMP, body STRING",
    "pr_details": "number BIGINT, fetched_at TIMESTAMP, body STRING",
    "review_pages": "pr_number BIGINT, page INT, fetched_at TIMESTAMP, body STRING",
    "issue_pages": "page_id BIGINT, fetched_at TIMESTAMP, body STRING",
    "commit_pages": "page_id BIGINT, fetched_at TIMESTAMP, body STRING",
}
