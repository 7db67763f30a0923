"""Staging models: one typed, flat row per raw document.

Each model is one SQL statement over a raw table. The same text gives a DataFrame
over any raw rows and a view in the catalog. It parses the payload exactly once
with a declared schema and then projects typed columns from the parsed struct.
There is no filter, dedup or shuffle here: repeated documents stay repeated, and
every staging model is a narrow, map-only stage that scales with the input files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from devpulse import schemas


def _parsed(source: str, schema: T.StructType, *columns: str) -> str:
    """``columns`` of a raw table and ``j``, its payload parsed once.

    The parse is made by a generator, so a later filter on a parsed field is not pushed
    below it with a second copy of the parse. Invalid JSON fails the run.
    """
    parse = f"from_json(payload, '{schemas.ddl(schema)}', map('mode', 'FAILFAST'))"
    return f"(SELECT {', '.join(columns)}, explode(array({parse})) AS j FROM {source})"


def _key(account_id: str, login: str, email: str) -> str:
    """Identity of a contributor, as in :func:`devpulse.functions.contributor_key`."""
    return f"md5(coalesce(CAST(CAST({account_id} AS BIGINT) AS STRING), concat('login_', {login}), concat('email_', {email})))"


LABEL_NAMES = "coalesce(transform(j.labels, x -> x.name), CAST(array() AS ARRAY<STRING>))"


def pull_requests_sql(source: str, *keep: str) -> str:
    """Raw PR documents flattened.

    Author fields come from ``user``, branches from ``head.ref`` and ``base.ref``. Adds the
    merge flag, the requested-reviewer count (NULL when the list is absent), the author's
    contributor key and label names.
    """
    return f"""
SELECT {''.join(f'{c}, ' for c in keep)}
  CAST(id AS BIGINT) AS pr_id, CAST(j.number AS INT) AS pr_number, j.html_url AS pr_url, j.state AS pr_state,
  j.title AS pr_title, CAST(j.draft AS BOOLEAN) AS is_draft,
  CAST(j.created_at AS TIMESTAMP) AS created_at, CAST(j.updated_at AS TIMESTAMP) AS updated_at,
  CAST(j.closed_at AS TIMESTAMP) AS closed_at, CAST(j.merged_at AS TIMESTAMP) AS merged_at,
  j.merged_at IS NOT NULL AS is_merged, j.merge_commit_sha AS merge_commit_sha,
  CAST(j.user.id AS BIGINT) AS author_id, j.user.login AS author_login, j.user.type AS author_type, j.user.email AS author_email,
  j.author_association AS author_association, j.head.ref AS source_branch, j.base.ref AS target_branch,
  CAST(j.commits AS INT) AS commits_count, CAST(j.additions AS INT) AS additions_count,
  CAST(j.deletions AS INT) AS deletions_count, CAST(j.changed_files AS INT) AS changed_files_count,
  CAST(j.comments AS INT) AS comments_count, CAST(j.review_comments AS INT) AS review_comments_count,
  CAST(array_size(j.requested_reviewers) AS BIGINT) AS requested_reviewer_count, _extracted_at,
  {_key('j.user.id', 'j.user.login', 'j.user.email')} AS author_contributor_key, {LABEL_NAMES} AS label_names
FROM {_parsed(source, schemas.PULL_REQUEST, 'id', '_extracted_at', *keep)}"""


def reviews_sql(source: str, *keep: str) -> str:
    """Raw review documents flattened; id and PR number come from the envelope."""
    return f"""
SELECT {''.join(f'{c}, ' for c in keep)}
  CAST(id AS BIGINT) AS review_id, CAST(pr_number AS INT) AS pr_number, j.commit_id AS commit_id, j.state AS review_state,
  j.html_url AS review_url, CAST(j.submitted_at AS TIMESTAMP) AS submitted_at,
  j.user.login AS reviewer_login, CAST(j.user.id AS BIGINT) AS reviewer_id, j.user.type AS reviewer_type, j.user.email AS reviewer_email,
  j.author_association AS author_association, _extracted_at,
  {_key('j.user.id', 'j.user.login', 'j.user.email')} AS reviewer_contributor_key
FROM {_parsed(source, schemas.REVIEW, 'id', 'pr_number', '_extracted_at', *keep)}"""


def issues_sql(source: str, *keep: str) -> str:
    """Raw issue documents flattened, with author, single assignee and reactions."""
    accounts = {
        who: f"j.{field}.login AS {who}_login, CAST(j.{field}.id AS BIGINT) AS {who}_id, j.{field}.type AS {who}_type, j.{field}.email AS {who}_email"
        for who, field in (("author", "user"), ("assignee", "assignee"))
    }
    return f"""
SELECT {''.join(f'{c}, ' for c in keep)}
  CAST(id AS BIGINT) AS issue_id, CAST(j.number AS INT) AS issue_number, j.title AS issue_title, j.state AS issue_state,
  j.state_reason AS state_reason, j.html_url AS issue_url, CAST(j.created_at AS TIMESTAMP) AS created_at,
  CAST(j.updated_at AS TIMESTAMP) AS updated_at, CAST(j.closed_at AS TIMESTAMP) AS closed_at,
  {accounts['author']}, j.author_association AS author_association, {accounts['assignee']}, CAST(j.comments AS INT) AS comment_count,
  CAST(j.reactions.total_count AS INT) AS reaction_total, CAST(j.reactions.`+1` AS INT) AS reaction_thumbs_up,
  CAST(j.reactions.`-1` AS INT) AS reaction_thumbs_down, CAST(j.reactions.laugh AS INT) AS reaction_laugh,
  CAST(j.reactions.hooray AS INT) AS reaction_hooray, CAST(j.reactions.confused AS INT) AS reaction_confused,
  CAST(j.reactions.heart AS INT) AS reaction_heart, CAST(j.reactions.rocket AS INT) AS reaction_rocket,
  CAST(j.reactions.eyes AS INT) AS reaction_eyes, _extracted_at,
  {_key('j.user.id', 'j.user.login', 'j.user.email')} AS author_contributor_key,
  {_key('j.assignee.id', 'j.assignee.login', 'j.assignee.email')} AS assignee_contributor_key, {LABEL_NAMES} AS label_names
FROM {_parsed(source, schemas.ISSUE, 'id', '_extracted_at', *keep)}"""


def commits_sql(source: str) -> str:
    """Raw commit documents flattened, with the payload.

    Accounts come from the top-level ``author`` and ``committer``; emails and dates from
    ``commit.author`` and ``commit.committer``. A commit without a linked account is
    keyed by its email exactly as written.
    """
    return f"""
SELECT payload, sha AS commit_sha, j.html_url AS commit_url, j.commit.message AS commit_message,
  CAST(j.commit.author.date AS TIMESTAMP) AS authored_at, CAST(j.commit.committer.date AS TIMESTAMP) AS committed_at,
  j.author.login AS author_login, CAST(j.author.id AS BIGINT) AS author_id, j.author.type AS author_type, j.commit.author.email AS author_email,
  j.committer.login AS committer_login, CAST(j.committer.id AS BIGINT) AS committer_id, j.committer.type AS committer_type,
  j.commit.committer.email AS committer_email, _extracted_at,
  {_key('j.author.id', 'j.author.login', 'j.commit.author.email')} AS author_contributor_key,
  {_key('j.committer.id', 'j.committer.login', 'j.commit.committer.email')} AS committer_contributor_key
FROM {_parsed(source, schemas.COMMIT, 'payload', 'sha', '_extracted_at')}"""


def stg_pull_requests(raw: DataFrame, *keep: str) -> DataFrame:
    """Typed PR rows; ``keep`` names raw columns to carry along."""
    return raw.sparkSession.sql(pull_requests_sql("{raw}", *keep), raw=raw)


def stg_reviews(raw: DataFrame, *keep: str) -> DataFrame:
    """Typed review rows; ``keep`` as for PRs."""
    return raw.sparkSession.sql(reviews_sql("{raw}", *keep), raw=raw)


def stg_issues(raw: DataFrame, *keep: str) -> DataFrame:
    """Typed issue rows; ``keep`` as for PRs."""
    return raw.sparkSession.sql(issues_sql("{raw}", *keep), raw=raw)


def stg_commits(raw: DataFrame) -> DataFrame:
    """Typed commit rows."""
    return raw.sparkSession.sql(commits_sql("{raw}"), raw=raw)
