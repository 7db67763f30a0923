"""What each model returns, restated as DuckDB SQL over the raw tables.

These statements are an independent statement of the models' semantics, used
to check the Spark jobs: they read the payload with DuckDB's JSON operators
instead of a declared schema, convert zones with ICU and count hours with
epoch arithmetic. Every statement reads views named after the raw tables
(``pull_requests``, ``reviews``, ``issues``, ``commits``).
"""

from __future__ import annotations

TZ = "Europe/Amsterdam"


def _key(i: str, login: str, email: str) -> str:
    return f"md5(coalesce(CAST(({i}) AS VARCHAR), 'login_' || ({login}), 'email_' || ({email})))"


def _local(c: str) -> str:
    return f"timezone('{TZ}', {c})"


def _hours(a: str, b: str) -> str:
    return f"CAST(floor(epoch_us({b}) / 3600000000) - floor(epoch_us({a}) / 3600000000) AS BIGINT)"


def _days(a: str, b: str) -> str:
    return f"CAST(date_diff('day', CAST({_local(a)} AS DATE), CAST({_local(b)} AS DATE)) AS BIGINT)"


def _labels(doc: str) -> str:
    return (
        f"CASE WHEN json_type({doc}->'labels') = 'ARRAY' "
        f"THEN json_extract_string({doc}, '$.labels[*].name') ELSE CAST([] AS VARCHAR[]) END"
    )


STG_PULL_REQUESTS_SQL = f"""
SELECT
  CAST(id AS BIGINT) AS pr_id,
  CAST(payload->>'number' AS INTEGER) AS pr_number,
  payload->>'html_url' AS pr_url,
  payload->>'state' AS pr_state,
  payload->>'title' AS pr_title,
  CAST(payload->>'draft' AS BOOLEAN) AS is_draft,
  CAST(payload->>'created_at' AS TIMESTAMPTZ) AS created_at,
  CAST(payload->>'updated_at' AS TIMESTAMPTZ) AS updated_at,
  CAST(payload->>'closed_at' AS TIMESTAMPTZ) AS closed_at,
  CAST(payload->>'merged_at' AS TIMESTAMPTZ) AS merged_at,
  payload->>'merged_at' IS NOT NULL AS is_merged,
  payload->>'merge_commit_sha' AS merge_commit_sha,
  CAST(payload->'user'->>'id' AS BIGINT) AS author_id,
  payload->'user'->>'login' AS author_login,
  payload->'user'->>'type' AS author_type,
  payload->'user'->>'email' AS author_email,
  payload->>'author_association' AS author_association,
  payload->'head'->>'ref' AS source_branch,
  payload->'base'->>'ref' AS target_branch,
  CAST(payload->>'commits' AS INTEGER) AS commits_count,
  CAST(payload->>'additions' AS INTEGER) AS additions_count,
  CAST(payload->>'deletions' AS INTEGER) AS deletions_count,
  CAST(payload->>'changed_files' AS INTEGER) AS changed_files_count,
  CAST(payload->>'comments' AS INTEGER) AS comments_count,
  CAST(payload->>'review_comments' AS INTEGER) AS review_comments_count,
  CASE WHEN json_type(payload->'requested_reviewers') = 'ARRAY'
       THEN CAST(json_array_length(payload->'requested_reviewers') AS BIGINT) END
    AS requested_reviewer_count,
  _extracted_at,
  {_key("payload->'user'->>'id'", "payload->'user'->>'login'", "payload->'user'->>'email'")}
    AS author_contributor_key,
  {_labels("payload")} AS label_names
FROM pull_requests
"""

STG_REVIEWS_SQL = f"""
SELECT
  CAST(id AS BIGINT) AS review_id,
  CAST(pr_number AS INTEGER) AS pr_number,
  payload->>'commit_id' AS commit_id,
  payload->>'state' AS review_state,
  payload->>'html_url' AS review_url,
  CAST(payload->>'submitted_at' AS TIMESTAMPTZ) AS submitted_at,
  payload->'user'->>'login' AS reviewer_login,
  CAST(payload->'user'->>'id' AS BIGINT) AS reviewer_id,
  payload->'user'->>'type' AS reviewer_type,
  payload->'user'->>'email' AS reviewer_email,
  payload->>'author_association' AS author_association,
  _extracted_at,
  {_key("payload->'user'->>'id'", "payload->'user'->>'login'", "payload->'user'->>'email'")}
    AS reviewer_contributor_key
FROM reviews
"""


def _account(prefix: str, obj: str) -> str:
    return (
        f"payload->'{obj}'->>'login' AS {prefix}_login, "
        f"CAST(payload->'{obj}'->>'id' AS BIGINT) AS {prefix}_id, "
        f"payload->'{obj}'->>'type' AS {prefix}_type, "
        f"payload->'{obj}'->>'email' AS {prefix}_email"
    )


STG_ISSUES_SQL = f"""
SELECT
  CAST(id AS BIGINT) AS issue_id,
  CAST(payload->>'number' AS INTEGER) AS issue_number,
  payload->>'title' AS issue_title,
  payload->>'state' AS issue_state,
  payload->>'state_reason' AS state_reason,
  payload->>'html_url' AS issue_url,
  CAST(payload->>'created_at' AS TIMESTAMPTZ) AS created_at,
  CAST(payload->>'updated_at' AS TIMESTAMPTZ) AS updated_at,
  CAST(payload->>'closed_at' AS TIMESTAMPTZ) AS closed_at,
  {_account("author", "user")},
  payload->>'author_association' AS author_association,
  {_account("assignee", "assignee")},
  CAST(payload->>'comments' AS INTEGER) AS comment_count,
  CAST(payload->'reactions'->>'total_count' AS INTEGER) AS reaction_total,
  CAST(payload->'reactions'->>'+1' AS INTEGER) AS reaction_thumbs_up,
  CAST(payload->'reactions'->>'-1' AS INTEGER) AS reaction_thumbs_down,
  CAST(payload->'reactions'->>'laugh' AS INTEGER) AS reaction_laugh,
  CAST(payload->'reactions'->>'hooray' AS INTEGER) AS reaction_hooray,
  CAST(payload->'reactions'->>'confused' AS INTEGER) AS reaction_confused,
  CAST(payload->'reactions'->>'heart' AS INTEGER) AS reaction_heart,
  CAST(payload->'reactions'->>'rocket' AS INTEGER) AS reaction_rocket,
  CAST(payload->'reactions'->>'eyes' AS INTEGER) AS reaction_eyes,
  _extracted_at,
  {_key("payload->'user'->>'id'", "payload->'user'->>'login'", "payload->'user'->>'email'")}
    AS author_contributor_key,
  {_key("payload->'assignee'->>'id'", "payload->'assignee'->>'login'", "payload->'assignee'->>'email'")}
    AS assignee_contributor_key,
  {_labels("payload")} AS label_names
FROM issues
"""

STG_COMMITS_SQL = f"""
SELECT
  payload,
  sha AS commit_sha,
  payload->>'html_url' AS commit_url,
  payload->'commit'->>'message' AS commit_message,
  CAST(payload->'commit'->'author'->>'date' AS TIMESTAMPTZ) AS authored_at,
  CAST(payload->'commit'->'committer'->>'date' AS TIMESTAMPTZ) AS committed_at,
  payload->'author'->>'login' AS author_login,
  CAST(payload->'author'->>'id' AS BIGINT) AS author_id,
  payload->'author'->>'type' AS author_type,
  payload->'commit'->'author'->>'email' AS author_email,
  payload->'committer'->>'login' AS committer_login,
  CAST(payload->'committer'->>'id' AS BIGINT) AS committer_id,
  payload->'committer'->>'type' AS committer_type,
  payload->'commit'->'committer'->>'email' AS committer_email,
  _extracted_at,
  {_key("payload->'author'->>'id'", "payload->'author'->>'login'", "payload->'commit'->'author'->>'email'")}
    AS author_contributor_key,
  {_key("payload->'committer'->>'id'", "payload->'committer'->>'login'", "payload->'commit'->'committer'->>'email'")}
    AS committer_contributor_key
FROM commits
"""

PR_REVIEW_SUMMARY_BODY = """
SELECT
  pr_number,
  min(CASE WHEN reviewer_type = 'User' THEN submitted_at END) AS first_user_review_at,
  min(CASE WHEN reviewer_type = 'Bot' THEN submitted_at END) AS first_bot_review_at,
  count(*) AS total_review_count
FROM stg_reviews
GROUP BY pr_number
"""

FCT_PULL_REQUESTS_BODY = f"""
SELECT
  pr.pr_id, pr.pr_number, pr.pr_title, pr.pr_state, pr.source_branch, pr.target_branch,
  pr.author_contributor_key, pr.author_login, pr.author_type, pr.author_id,
  pr.comments_count, pr.is_merged,
  {_local("pr.created_at")} AS created_at,
  {_local("pr.updated_at")} AS updated_at,
  {_local("pr.closed_at")} AS closed_at,
  {_local("pr.merged_at")} AS merged_at,
  pr.additions_count, pr.deletions_count, pr.changed_files_count,
  pr.additions_count + pr.deletions_count AS total_changes,
  pr.review_comments_count, pr.commits_count,
  {_local("rs.first_user_review_at")} AS first_user_review_at,
  {_local("rs.first_bot_review_at")} AS first_bot_review_at,
  rs.total_review_count,
  CASE WHEN pr.is_merged THEN {_hours("pr.created_at", "pr.merged_at")} END AS cycle_time_hours,
  CASE WHEN pr.is_merged THEN {_days("pr.created_at", "pr.merged_at")} END AS cycle_time_days,
  {_hours("pr.created_at", "rs.first_user_review_at")} AS time_to_first_review_hours,
  pr._extracted_at,
  CASE WHEN pr.additions_count + pr.deletions_count <= 50 THEN 'small'
       WHEN pr.additions_count + pr.deletions_count <= 250 THEN 'medium'
       ELSE 'large' END AS pr_size
FROM stg_pull_requests pr
LEFT JOIN pr_review_summary rs ON pr.pr_number = rs.pr_number
WHERE pr.is_draft = false AND pr.author_type = 'User'
"""

FCT_ISSUES_BODY = f"""
SELECT
  issue_id, issue_number, issue_title, issue_state, state_reason,
  {_local("created_at")} AS created_at,
  {_local("updated_at")} AS updated_at,
  {_local("closed_at")} AS closed_at,
  author_contributor_key, author_login, author_id, author_type, author_association,
  comment_count, label_names,
  coalesce(list_contains(label_names, 'Bug'), false) AS is_bug,
  {_hours("created_at", "closed_at")} AS hours_to_close,
  {_days("created_at", "closed_at")} AS days_to_close,
  closed_at IS NOT NULL AS is_resolved,
  closed_at IS NULL AS is_open,
  issue_state = 'closed' AND state_reason = 'completed' AS is_completed,
  _extracted_at,
  CASE WHEN closed_at IS NULL THEN 'open'
       WHEN {_hours("created_at", "closed_at")} <= 24 THEN 'within_24h'
       WHEN {_days("created_at", "closed_at")} <= 7 THEN 'within_7_days'
       WHEN {_days("created_at", "closed_at")} <= 14 THEN 'within_14_days'
       WHEN {_days("created_at", "closed_at")} <= 30 THEN 'within_30_days'
       ELSE 'over_30_days' END AS resolution_bucket
FROM stg_issues
WHERE author_type = 'User'
"""

KPI_CYCLE_TIME_BODY = """
SELECT
  CAST(date_trunc('month', created_at) AS DATE) AS creation_month,
  pr_size,
  count(*) AS merged_pr_count,
  CASE WHEN pr_size <> 'large' THEN CAST(median(cycle_time_hours) AS DOUBLE) END
    AS median_cycle_time_hours,
  CAST(avg(cycle_time_hours) AS DOUBLE) AS mean_cycle_time_hours
FROM fct_pull_requests
WHERE is_merged AND cycle_time_hours > 0 AND CAST(created_at AS DATE) >= DATE '2025-01-01'
GROUP BY 1, 2
ORDER BY 1 DESC, list_position(['small', 'medium', 'large'], pr_size)
"""

KPI_TIME_TO_FIRST_REVIEW_BODY = """
SELECT
  CAST(date_trunc('month', created_at) AS DATE) AS creation_month,
  count(*) AS merged_pr_count,
  CAST(median(time_to_first_review_hours) AS DOUBLE) AS median_time_to_first_review_hours,
  CAST(count_if(time_to_first_review_hours <= 24) AS DOUBLE) / count(*) AS pct_reviewed_within_24h
FROM fct_pull_requests
WHERE time_to_first_review_hours IS NOT NULL AND CAST(created_at AS DATE) >= DATE '2025-01-01'
GROUP BY 1
ORDER BY 1 DESC
"""

KPI_BUG_RESOLUTION_TIME_BODY = """
SELECT
  CAST(date_trunc('quarter', created_at) AS DATE) AS creation_quarter,
  count(*) AS resolved_bug_count,
  CAST(median(hours_to_close) AS DOUBLE) AS median_hours_to_resolve,
  CAST(avg(hours_to_close) AS DOUBLE) AS mean_hours_to_resolve,
  CAST(count_if(days_to_close <= 7) AS DOUBLE) / count(*) AS pct_resolved_within_7d
FROM fct_issues
WHERE is_bug AND is_completed AND CAST(created_at AS DATE) >= DATE '2025-01-01'
GROUP BY 1
ORDER BY 1 DESC
"""

KPI_BUG_RESOLUTION_BUCKETS_BODY = """
SELECT
  CAST(date_trunc('week', created_at) AS DATE) AS creation_week,
  resolution_bucket,
  count(*) AS bug_count
FROM fct_issues
WHERE is_bug AND (is_completed OR is_open) AND CAST(created_at AS DATE) >= DATE '2025-01-01'
GROUP BY 1, 2
ORDER BY 1 DESC, 2
"""


def _activity(role, key, kind, gid, login, at, table, where=""):
    return (
        f"SELECT '{role}' AS role, {key} AS contributor_key, {kind} AS contributor_type, "
        f"{gid} AS github_id, {login} AS login, {at} AS activity_at FROM {table} {where}"
    )


CONTRIBUTOR_ACTIVITY_BODY = " UNION ALL ".join(
    [
        _activity("pr_author", "author_contributor_key", "author_type", "author_id",
                  "author_login", "created_at", "stg_pull_requests"),
        _activity("reviewer", "reviewer_contributor_key", "reviewer_type", "reviewer_id",
                  "reviewer_login", "submitted_at", "stg_reviews"),
        _activity("issue_author", "author_contributor_key", "author_type", "author_id",
                  "author_login", "created_at", "stg_issues"),
        _activity("assignee", "assignee_contributor_key", "assignee_type", "assignee_id",
                  "assignee_login", "created_at", "stg_issues",
                  "WHERE assignee_contributor_key IS NOT NULL"),
        _activity("commit_author", "author_contributor_key", "author_type", "author_id",
                  "author_login", "authored_at", "stg_commits"),
        _activity("committer", "committer_contributor_key", "committer_type",
                  "committer_id", "committer_login", "committed_at", "stg_commits"),
    ]
)

CONTRIBUTOR_ROLE_STATS_BODY = """
SELECT contributor_key, role, count(*) AS activity_count, min(activity_at) AS first_activity_at
FROM contributor_activity
WHERE contributor_key IS NOT NULL
GROUP BY 1, 2
"""

CONTRIBUTORS_SPINE_BODY = """
SELECT contributor_key, contributor_type, github_id, login, activity_at AS last_activity_at
FROM contributor_activity
WHERE contributor_key IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY contributor_key
  ORDER BY activity_at DESC NULLS LAST, login DESC NULLS LAST,
           contributor_type DESC NULLS LAST, github_id DESC NULLS LAST) = 1
"""

DIM_CONTRIBUTORS_BODY = """
SELECT
  s.contributor_key, s.github_id, s.login, s.contributor_type,
  coalesce(pa.activity_count, 0) > 0 AS is_pr_author,
  coalesce(ia.activity_count, 0) > 0 AS is_issue_author,
  coalesce(asg.activity_count, 0) > 0 AS is_assignee,
  coalesce(rv.activity_count, 0) > 0 AS is_reviewer,
  coalesce(ca.activity_count, 0) > 0 AS is_commit_author,
  coalesce(cm.activity_count, 0) > 0 AS is_committer,
  coalesce(pa.activity_count, 0) AS pull_request_count,
  coalesce(ia.activity_count, 0) AS issue_count,
  coalesce(asg.activity_count, 0) AS assigned_issue_count,
  coalesce(rv.activity_count, 0) AS review_count,
  coalesce(ca.activity_count, 0) AS commit_count,
  coalesce(cm.activity_count, 0) AS commits_committed_count,
  least(pa.first_activity_at, ia.first_activity_at, asg.first_activity_at,
        rv.first_activity_at, ca.first_activity_at, cm.first_activity_at) AS first_activity_at,
  s.last_activity_at
FROM contributors_spine s
LEFT JOIN contributor_role_stats pa ON pa.contributor_key = s.contributor_key AND pa.role = 'pr_author'
LEFT JOIN contributor_role_stats ia ON ia.contributor_key = s.contributor_key AND ia.role = 'issue_author'
LEFT JOIN contributor_role_stats asg ON asg.contributor_key = s.contributor_key AND asg.role = 'assignee'
LEFT JOIN contributor_role_stats rv ON rv.contributor_key = s.contributor_key AND rv.role = 'reviewer'
LEFT JOIN contributor_role_stats ca ON ca.contributor_key = s.contributor_key AND ca.role = 'commit_author'
LEFT JOIN contributor_role_stats cm ON cm.contributor_key = s.contributor_key AND cm.role = 'committer'
"""

CONTRIBUTOR_LOGIN_HISTORY_BODY = """
SELECT contributor_key, login, min(activity_at) AS first_seen_at, max(activity_at) AS last_seen_at,
       count(*) AS activity_count,
       count(*) OVER (PARTITION BY contributor_key) AS logins_for_key
FROM contributor_activity
WHERE contributor_key IS NOT NULL AND login IS NOT NULL
GROUP BY 1, 2
"""

# Each model's body, with the models it reads. Statements are assembled by
# putting every dependency, in order, into one WITH clause.
_MODELS: dict[str, tuple[str, tuple[str, ...]]] = {
    "stg_pull_requests": (STG_PULL_REQUESTS_SQL, ()),
    "stg_reviews": (STG_REVIEWS_SQL, ()),
    "stg_issues": (STG_ISSUES_SQL, ()),
    "stg_commits": (STG_COMMITS_SQL, ()),
    "pr_review_summary": (PR_REVIEW_SUMMARY_BODY, ("stg_reviews",)),
    "fct_pull_requests": (FCT_PULL_REQUESTS_BODY, ("stg_pull_requests", "pr_review_summary")),
    "fct_issues": (FCT_ISSUES_BODY, ("stg_issues",)),
    "kpi_cycle_time": (KPI_CYCLE_TIME_BODY, ("fct_pull_requests",)),
    "kpi_time_to_first_review": (KPI_TIME_TO_FIRST_REVIEW_BODY, ("fct_pull_requests",)),
    "kpi_bug_resolution_time": (KPI_BUG_RESOLUTION_TIME_BODY, ("fct_issues",)),
    "kpi_bug_resolution_buckets": (KPI_BUG_RESOLUTION_BUCKETS_BODY, ("fct_issues",)),
    "contributor_activity": (
        CONTRIBUTOR_ACTIVITY_BODY,
        ("stg_pull_requests", "stg_reviews", "stg_issues", "stg_commits"),
    ),
    "contributor_role_stats": (CONTRIBUTOR_ROLE_STATS_BODY, ("contributor_activity",)),
    "contributors_spine": (CONTRIBUTORS_SPINE_BODY, ("contributor_activity",)),
    "dim_contributors": (
        DIM_CONTRIBUTORS_BODY,
        ("contributors_spine", "contributor_role_stats"),
    ),
    "contributor_login_history": (CONTRIBUTOR_LOGIN_HISTORY_BODY, ("contributor_activity",)),
}


def _closure(names) -> list[str]:
    order: list[str] = []

    def visit(n: str) -> None:
        for d in _MODELS[n][1]:
            visit(d)
        if n not in order:
            order.append(n)

    for n in names:
        visit(n)
    return order


def statement(body: str, *deps: str) -> str:
    """A runnable statement: ``body`` preceded by a WITH clause of its models."""
    chain = _closure(deps)
    if not chain:
        return body
    ctes = ",\n".join(f"{n} AS ({_MODELS[n][0]})" for n in chain)
    return f"WITH {ctes}\n{body}"


def model(name: str) -> str:
    """The runnable statement of one model."""
    body, deps = _MODELS[name]
    return statement(body, *deps)


def register(name: str, body: str, *deps: str) -> None:
    """Add a derived model that later statements may depend on."""
    _MODELS[name] = (body, deps)


# Reports --------------------------------------------------------------------

START = "DATE '2025-01-01'"

PR_LABEL_ROWS_BODY = """
SELECT pr_id, pr_number, CAST(i - 1 AS INTEGER) AS position, label_names[i] AS label
FROM stg_pull_requests, unnest(range(1, len(label_names) + 1)) AS t(i)
"""

LABEL_FREQUENCY_BODY = f"""
SELECT label, count(*) AS issue_count
FROM fct_issues, unnest(label_names) AS t(label)
WHERE CAST(created_at AS DATE) >= {START}
GROUP BY label
ORDER BY issue_count DESC, label
"""

CYCLE_TIME_PIVOT_BODY = """
SELECT creation_month,
  max(CASE WHEN pr_size = 'small' THEN median_cycle_time_hours END) AS small_median_hours,
  max(CASE WHEN pr_size = 'medium' THEN median_cycle_time_hours END) AS medium_median_hours
FROM kpi_cycle_time
WHERE median_cycle_time_hours IS NOT NULL
GROUP BY 1
ORDER BY 1
"""


def _bucket(b: str, name: str) -> str:
    return (
        f"CAST(coalesce(sum(bug_count) FILTER (WHERE resolution_bucket = '{b}'), 0) AS BIGINT)"
        f" AS {name}"
    )


BUG_BUCKET_PIVOT_BODY = f"""
SELECT creation_week, strftime(creation_week, '%d %b') AS week_label,
  {_bucket("within_24h", "within_24h")},
  {_bucket("within_7_days", "within_7_days")},
  {_bucket("within_14_days", "within_14_days")},
  {_bucket("within_30_days", "within_30_days")},
  {_bucket("over_30_days", "over_30_days")},
  {_bucket("open", "still_open")}
FROM kpi_bug_resolution_buckets
WHERE creation_week >= DATE '2026-03-01' - INTERVAL 6 MONTH
GROUP BY 1
ORDER BY 1
"""

REVIEW_WAIT_TREND_BODY = """
SELECT creation_month, median_time_to_first_review_hours,
       pct_reviewed_within_24h * 100 AS pct_reviewed_within_24h
FROM kpi_time_to_first_review ORDER BY 1
"""

BUG_RESOLUTION_TREND_BODY = """
SELECT creation_quarter, median_hours_to_resolve,
       pct_resolved_within_7d * 100 AS pct_resolved_within_7d
FROM kpi_bug_resolution_time ORDER BY 1
"""

PR_SIZE_VALUES_BODY = f"""
SELECT CAST(total_changes AS DOUBLE) AS v FROM fct_pull_requests
WHERE total_changes IS NOT NULL AND CAST(created_at AS DATE) >= {START}
"""

CAPPED_PR_SIZE_VALUES_BODY = "SELECT least(v, 1000.0) AS v FROM pr_size_values"

CYCLE_HOUR_VALUES_BODY = f"""
SELECT CAST(cycle_time_hours AS DOUBLE) AS v FROM fct_pull_requests
WHERE is_merged AND cycle_time_hours IS NOT NULL AND cycle_time_hours < 720
  AND CAST(created_at AS DATE) >= {START}
"""

REVIEW_WAIT_VALUES_BODY = f"""
SELECT CAST(time_to_first_review_hours AS DOUBLE) AS v FROM fct_pull_requests
WHERE time_to_first_review_hours IS NOT NULL AND CAST(created_at AS DATE) >= {START}
"""

BUG_CLOSE_VALUES_BODY = f"""
SELECT CAST(hours_to_close AS DOUBLE) AS v FROM fct_issues
WHERE is_bug AND is_resolved AND hours_to_close >= 0 AND CAST(created_at AS DATE) >= {START}
"""

CAPPED_REVIEW_WAIT_VALUES_BODY = """
SELECT CASE WHEN v > cap THEN cap ELSE v END AS v
FROM review_wait_values, (SELECT quantile_cont(v, 0.95) AS cap FROM review_wait_values)
"""

CAPPED_BUG_CLOSE_VALUES_BODY = """
SELECT CASE WHEN v > cap THEN cap ELSE v END AS v
FROM bug_close_values, (SELECT quantile_cont(v, 0.9) AS cap FROM bug_close_values)
"""

_LEVELS = (25, 33, 50, 66, 75, 90, 95)

PR_SIZE_PERCENTILES_BODY = f"""
SELECT 'p' || CAST(l AS VARCHAR) AS percentile, CAST(l AS INTEGER) AS level,
       CAST(trunc(qs[i]) AS BIGINT) AS lines
FROM (SELECT count(*) AS n, quantile_cont(v, {[x / 100 for x in _LEVELS]}) AS qs FROM pr_size_values),
     (SELECT unnest({list(_LEVELS)}) AS l, unnest(range(1, {len(_LEVELS) + 1})) AS i)
WHERE n > 0
ORDER BY level
"""

CYCLE_TIME_OUTLIER_SHARE_BODY = f"""
SELECT CAST(count_if(cycle_time_hours >= 720) AS BIGINT) AS n_outliers,
       count(*) AS n_total,
       CASE WHEN count(*) > 0
            THEN CAST(count_if(cycle_time_hours >= 720) AS DOUBLE) * 100 / count(*) END
         AS pct_outliers
FROM fct_pull_requests
WHERE is_merged AND cycle_time_hours IS NOT NULL AND CAST(created_at AS DATE) >= {START}
"""

PR_SIZE_PROFILE_BODY = """
SELECT count(*) AS n_prs, CAST(median(v) AS DOUBLE) AS median_lines,
       CAST(avg(v) AS DOUBLE) AS mean_lines, CAST(count_if(v > 1000) AS BIGINT) AS n_over_cap,
       CAST(1000 AS INTEGER) AS cap
FROM pr_size_values
"""

CYCLE_TIME_PROFILE_BODY = """
SELECT count(*) AS n_prs, CAST(median(v) AS DOUBLE) AS median_hours,
       CAST(avg(v) AS DOUBLE) AS mean_hours
FROM cycle_hour_values
"""

REVIEW_WAIT_PROFILE_BODY = """
SELECT count(v) AS n_prs, max(cap) AS cap, CAST(count_if(v > cap) AS BIGINT) AS n_above_cap,
       CAST(median(CASE WHEN v > cap THEN cap ELSE v END) AS DOUBLE) AS median_capped
FROM (SELECT quantile_cont(v, 0.95) AS cap FROM review_wait_values)
     LEFT JOIN review_wait_values ON true
"""

BUG_RESOLUTION_PROFILE_BODY = """
SELECT count(v) AS n_bugs, max(cap) AS cap, CAST(count_if(v > cap) AS BIGINT) AS n_above_cap,
       CAST(median(CASE WHEN v > cap THEN cap ELSE v END) AS DOUBLE) AS median_capped,
       CAST(avg(CASE WHEN v > cap THEN cap ELSE v END) AS DOUBLE) AS mean_capped
FROM (SELECT quantile_cont(v, 0.9) AS cap FROM bug_close_values)
     LEFT JOIN bug_close_values ON true
"""


def histogram_body(values: str, bins: int) -> str:
    """Equal-width bins by their literal definition, counted by range conditions."""
    return f"""
SELECT * FROM (
WITH st AS (SELECT count(v) AS n, min(v) AS lo0, max(v) AS hi0 FROM {values}),
r AS (SELECT n, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM st),
b AS (SELECT i AS bin, lo + (i - 1) * ((hi - lo) / {float(bins)}) AS bin_start,
             lo + i * ((hi - lo) / {float(bins)}) AS bin_end
      FROM r, range(1, {bins + 1}) AS t(i) WHERE n > 0)
SELECT CAST(bin AS INTEGER) AS bin, bin_start, bin_end,
       (SELECT count(*) FROM {values} x
         WHERE x.v >= b.bin_start AND (x.v < b.bin_end OR b.bin = {bins})) AS count
FROM b) ORDER BY bin
"""


def density_body(values: str, bins: int, points: int = 200) -> str:
    """Gaussian kernel density at evenly spaced points, scaled to histogram counts."""
    return f"""
SELECT * FROM (
WITH st AS (SELECT count(v) AS n, min(v) AS lo, max(v) AS hi, stddev_samp(v) AS s FROM {values}),
p AS (SELECT k, lo + k * ((hi - lo) / {float(points - 1)}) AS x, (hi - lo) / {float(bins)} AS width,
             s * pow(n, -0.2) AS h
      FROM st, range(0, {points}) AS t(k) WHERE n >= 2 AND s > 0)
SELECT CAST(k AS INTEGER) AS point, x,
       width * sum(exp(-0.5 * pow((x - v) / h, 2))) / (h * sqrt(2 * pi())) AS density
FROM p, {values}
GROUP BY k, x, width, h) ORDER BY point
"""


# Quality checks ----------------------------------------------------------------

_NOT_NULL = (
    ("stg_pull_requests", "pr_id"), ("stg_reviews", "review_id"), ("stg_issues", "issue_id"),
    ("stg_commits", "commit_sha"), ("contributors_spine", "contributor_key"),
    ("dim_contributors", "contributor_key"), ("fct_pull_requests", "pr_id"),
    ("fct_pull_requests", "created_at"), ("fct_issues", "issue_id"), ("fct_issues", "created_at"),
)
_UNIQUE = (
    ("stg_pull_requests", "pr_id"), ("stg_reviews", "review_id"), ("stg_issues", "issue_id"),
    ("stg_commits", "commit_sha"), ("contributors_spine", "contributor_key"),
    ("dim_contributors", "contributor_key"), ("fct_pull_requests", "pr_id"),
    ("fct_issues", "issue_id"),
)
_CHECKED_MODELS = tuple(dict.fromkeys(m for m, _ in _NOT_NULL))

CHECK_NOT_NULL_KEYS_BODY = " UNION ALL ".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, CAST(count_if({c} IS NULL) AS BIGINT) AS failing_rows,"
    f" count_if({c} IS NULL) = 0 AS passed FROM {m}"
    for m, c in _NOT_NULL
)

CHECK_UNIQUE_KEYS_BODY = " UNION ALL ".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, CAST({c} AS VARCHAR) AS key_value,"
    f" count(*) AS occurrences FROM {m} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for m, c in _UNIQUE
)

CHECK_PR_STATE_VALUES_BODY = """
SELECT pr_state, count(*) AS row_count FROM stg_pull_requests
WHERE pr_state IS NOT NULL AND pr_state NOT IN ('open', 'closed')
GROUP BY pr_state
"""

CHECK_AUTHOR_RELATIONSHIPS_BODY = " UNION ALL ".join(
    f"SELECT '{m}' AS model, author_contributor_key, count(*) AS failing_rows FROM {m}"
    " WHERE author_contributor_key IS NOT NULL AND author_contributor_key NOT IN"
    " (SELECT contributor_key FROM dim_contributors WHERE contributor_key IS NOT NULL)"
    " GROUP BY author_contributor_key"
    for m in ("fct_pull_requests", "fct_issues")
)

CHECK_MERGED_BEFORE_CREATED_BODY = """
SELECT pr_id, pr_number, created_at, merged_at FROM stg_pull_requests WHERE merged_at < created_at
"""

SOURCE_FRESHNESS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, max(_extracted_at) AS max_extracted_at,"
    f" CASE WHEN max(_extracted_at) IS NULL"
    f" OR max(_extracted_at) < TIMESTAMPTZ '2026-03-01 00:00:00+00' - INTERVAL 30 DAY"
    f" THEN 'warn' ELSE 'pass' END AS status FROM {t}"
    for t in ("pull_requests", "reviews", "issues", "commits")
)


def _status(failures: str) -> str:
    return f"CASE WHEN {failures} > 0 THEN 'fail' ELSE 'pass' END"


RUN_DATA_TESTS_BODY = " UNION ALL ".join(
    [
        "SELECT 'not_null__' || model || '__' || column_name AS test_name, 'not_null' AS kind,"
        f" failing_rows AS failures, {_status('failing_rows')} AS status FROM check_not_null_keys"
    ]
    + [
        f"SELECT 'unique__{m}__{c}' AS test_name, 'unique' AS kind, f AS failures,"
        f" {_status('f')} AS status FROM (SELECT count(*) AS f FROM check_unique_keys"
        f" WHERE model = '{m}' AND column_name = '{c}')"
        for m, c in _UNIQUE
    ]
    + [
        "SELECT 'accepted_values__stg_pull_requests__pr_state', 'accepted_values', f,"
        f" {_status('f')} FROM (SELECT count(*) AS f FROM check_pr_state_values)"
    ]
    + [
        f"SELECT 'relationships__{m}__author_contributor_key', 'relationships', f, {_status('f')}"
        f" FROM (SELECT CAST(coalesce(sum(failing_rows), 0) AS BIGINT) AS f"
        f" FROM check_author_relationships WHERE model = '{m}')"
        for m in ("fct_pull_requests", "fct_issues")
    ]
    + [
        "SELECT 'merged_before_created__stg_pull_requests__', 'merged_before_created', f,"
        f" {_status('f')} FROM (SELECT count(*) AS f FROM check_merged_before_created)"
    ]
    + [
        "SELECT 'freshness__' || table_name || '__', 'freshness', CAST(0 AS BIGINT), status"
        " FROM source_freshness"
    ]
) + " ORDER BY test_name"

_BUILT = (
    ("stg_pull_requests", "staging", "view"), ("stg_reviews", "staging", "view"),
    ("stg_issues", "staging", "view"), ("stg_commits", "staging", "view"),
    ("contributors_spine", "intermediate", "view"), ("fct_pull_requests", "marts", "table"),
    ("fct_issues", "marts", "table"), ("dim_contributors", "marts", "table"),
    ("kpi_cycle_time", "kpi", "table"), ("kpi_time_to_first_review", "kpi", "table"),
    ("kpi_bug_resolution_time", "kpi", "table"), ("kpi_bug_resolution_buckets", "kpi", "table"),
)

BUILD_ALL_MODELS_BODY = " UNION ALL ".join(
    f"SELECT '{m}' AS model, '{layer}' AS layer, '{kind}' AS kind, count(*) AS row_count FROM {m}"
    for m, layer, kind in _BUILT
)

_MODELS.update(
    {
        "pr_label_rows": (PR_LABEL_ROWS_BODY, ("stg_pull_requests",)),
        "label_frequency": (LABEL_FREQUENCY_BODY, ("fct_issues",)),
        "cycle_time_pivot": (CYCLE_TIME_PIVOT_BODY, ("kpi_cycle_time",)),
        "bug_bucket_pivot": (BUG_BUCKET_PIVOT_BODY, ("kpi_bug_resolution_buckets",)),
        "review_wait_trend": (REVIEW_WAIT_TREND_BODY, ("kpi_time_to_first_review",)),
        "bug_resolution_trend": (BUG_RESOLUTION_TREND_BODY, ("kpi_bug_resolution_time",)),
        "pr_size_values": (PR_SIZE_VALUES_BODY, ("fct_pull_requests",)),
        "capped_pr_size_values": (CAPPED_PR_SIZE_VALUES_BODY, ("pr_size_values",)),
        "cycle_hour_values": (CYCLE_HOUR_VALUES_BODY, ("fct_pull_requests",)),
        "review_wait_values": (REVIEW_WAIT_VALUES_BODY, ("fct_pull_requests",)),
        "capped_review_wait_values": (CAPPED_REVIEW_WAIT_VALUES_BODY, ("review_wait_values",)),
        "bug_close_values": (BUG_CLOSE_VALUES_BODY, ("fct_issues",)),
        "capped_bug_close_values": (CAPPED_BUG_CLOSE_VALUES_BODY, ("bug_close_values",)),
        "pr_size_percentiles": (PR_SIZE_PERCENTILES_BODY, ("pr_size_values",)),
        "cycle_time_outlier_share": (CYCLE_TIME_OUTLIER_SHARE_BODY, ("fct_pull_requests",)),
        "pr_size_profile": (PR_SIZE_PROFILE_BODY, ("pr_size_values",)),
        "cycle_time_profile": (CYCLE_TIME_PROFILE_BODY, ("cycle_hour_values",)),
        "review_wait_profile": (REVIEW_WAIT_PROFILE_BODY, ("review_wait_values",)),
        "bug_resolution_profile": (BUG_RESOLUTION_PROFILE_BODY, ("bug_close_values",)),
        "pr_size_histogram": (histogram_body("capped_pr_size_values", 40), ("capped_pr_size_values",)),
        "pr_size_density": (density_body("capped_pr_size_values", 40), ("capped_pr_size_values",)),
        "cycle_time_histogram": (histogram_body("cycle_hour_values", 30), ("cycle_hour_values",)),
        "cycle_time_density": (density_body("cycle_hour_values", 30), ("cycle_hour_values",)),
        "review_wait_histogram": (
            histogram_body("capped_review_wait_values", 30), ("capped_review_wait_values",)
        ),
        "review_wait_density": (
            density_body("capped_review_wait_values", 30), ("capped_review_wait_values",)
        ),
        "bug_resolution_histogram": (
            histogram_body("capped_bug_close_values", 30), ("capped_bug_close_values",)
        ),
        "bug_resolution_density": (
            density_body("capped_bug_close_values", 30), ("capped_bug_close_values",)
        ),
        "check_not_null_keys": (CHECK_NOT_NULL_KEYS_BODY, _CHECKED_MODELS),
        "check_unique_keys": (CHECK_UNIQUE_KEYS_BODY, _CHECKED_MODELS),
        "check_pr_state_values": (CHECK_PR_STATE_VALUES_BODY, ("stg_pull_requests",)),
        "check_author_relationships": (
            CHECK_AUTHOR_RELATIONSHIPS_BODY,
            ("fct_pull_requests", "fct_issues", "dim_contributors"),
        ),
        "check_merged_before_created": (CHECK_MERGED_BEFORE_CREATED_BODY, ("stg_pull_requests",)),
        "source_freshness": (SOURCE_FRESHNESS_SQL, ()),
        "run_data_tests": (
            RUN_DATA_TESTS_BODY,
            (
                "check_not_null_keys", "check_unique_keys", "check_pr_state_values",
                "check_author_relationships", "check_merged_before_created", "source_freshness",
            ),
        ),
        "build_all_models": (
            BUILD_ALL_MODELS_BODY,
            tuple(m for m, _, _ in _BUILT),
        ),
    }
)

# Models whose statement states what the job returns.
_HELPERS = (
    "pr_size_values", "capped_pr_size_values", "cycle_hour_values", "review_wait_values",
    "capped_review_wait_values", "bug_close_values", "capped_bug_close_values",
)
CHECKED = tuple(n for n in _MODELS if n not in _HELPERS)


# Landed pages ------------------------------------------------------------------


def _elements(table: str, *keys: str) -> str:
    k = ", ".join(keys)
    return f"""
SELECT {k}, CAST(i - 1 AS INTEGER) AS position, arr[i] AS e
FROM (SELECT {k}, from_json(body, '["json"]') AS arr FROM {table}
      WHERE json_valid(body) AND json_type(body) = 'ARRAY'),
     unnest(range(1, len(arr) + 1)) AS t(i)
"""


SINCE = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"

PRS_UPDATED_SINCE_BODY = f"""
SELECT page_id, position, CAST(e->>'id' AS BIGINT) AS pr_id,
       CAST(e->>'number' AS INTEGER) AS pr_number,
       CAST(e->>'updated_at' AS TIMESTAMPTZ) AS updated_at, e->>'state' AS state
FROM pr_elements
WHERE CAST(e->>'updated_at' AS TIMESTAMPTZ) >= {SINCE}
"""

ISSUE_FEED_WITHOUT_PRS_BODY = """
SELECT page_id, position, CAST(e->>'id' AS BIGINT) AS issue_id,
       CAST(e->>'number' AS INTEGER) AS issue_number,
       CAST(e->>'updated_at' AS TIMESTAMPTZ) AS updated_at, e->>'state' AS state
FROM issue_elements
WHERE NOT list_contains(json_keys(e), 'pull_request')
"""


def _overlaid(key: str) -> str:
    return (
        f"CASE WHEN d.detail IS NOT NULL AND list_contains(json_keys(d.detail), '{key}')"
        f" THEN d.detail->>'{key}' ELSE x.e->>'{key}' END"
    )


PR_DETAIL_OVERLAY_BODY = f"""
SELECT x.page_id, x.position, CAST(x.e->>'id' AS BIGINT) AS pr_id,
       CAST(x.e->>'number' AS INTEGER) AS pr_number,
       CAST({_overlaid("additions")} AS INTEGER) AS additions,
       CAST({_overlaid("deletions")} AS INTEGER) AS deletions,
       CAST({_overlaid("changed_files")} AS INTEGER) AS changed_files,
       CAST({_overlaid("commits")} AS INTEGER) AS commits,
       CAST({_overlaid("comments")} AS INTEGER) AS comments,
       CAST({_overlaid("review_comments")} AS INTEGER) AS review_comments,
       CAST({_overlaid("mergeable")} AS BOOLEAN) AS mergeable,
       {_overlaid("mergeable_state")} AS mergeable_state
FROM pr_elements x
LEFT JOIN (SELECT CAST(number AS INTEGER) AS number, arg_max(body, fetched_at) AS detail
           FROM pr_details GROUP BY 1) d
  ON CAST(x.e->>'number' AS INTEGER) = d.number
"""

REVIEW_PARENT_ATTACH_BODY = """
SELECT CAST(e->>'id' AS BIGINT) AS review_id, CAST(pr_number AS INTEGER) AS pr_number,
       CAST(page AS INTEGER) AS page, position,
       CAST(e->>'submitted_at' AS TIMESTAMPTZ) AS submitted_at,
       CAST(e->'user'->>'id' AS BIGINT) AS reviewer_id, e->>'state' AS review_state
FROM review_elements
WHERE CAST(pr_number AS INTEGER) IN (SELECT pr_number FROM prs_updated_since)
"""

_MODELS.update(
    {
        "pr_elements": (_elements("pr_pages", "page_id"), ()),
        "issue_elements": (_elements("issue_pages", "page_id"), ()),
        "review_elements": (_elements("review_pages", "pr_number", "page"), ()),
        "prs_updated_since": (PRS_UPDATED_SINCE_BODY, ("pr_elements",)),
        "issue_feed_without_prs": (ISSUE_FEED_WITHOUT_PRS_BODY, ("issue_elements",)),
        "pr_detail_overlay": (PR_DETAIL_OVERLAY_BODY, ("pr_elements",)),
        "review_parent_attach": (
            REVIEW_PARENT_ATTACH_BODY, ("review_elements", "prs_updated_since")
        ),
    }
)
_HELPERS = _HELPERS + ("pr_elements", "issue_elements", "review_elements")
CHECKED = tuple(n for n in _MODELS if n not in _HELPERS)


IDENTITY_CLUSTERS_SQL_BODY = """
SELECT node AS contributor_key, cluster_key,
       count(*) OVER (PARTITION BY cluster_key) AS cluster_size
FROM (
  WITH RECURSIVE
  nodes AS (SELECT DISTINCT contributor_key AS node FROM contributor_activity
            WHERE contributor_key IS NOT NULL),
  links AS (
    SELECT md5(CAST(author_id AS VARCHAR)) AS a, md5('email_' || author_email) AS b
    FROM stg_commits WHERE author_id IS NOT NULL AND author_email IS NOT NULL
    UNION
    SELECT md5(CAST(committer_id AS VARCHAR)), md5('email_' || committer_email)
    FROM stg_commits WHERE committer_id IS NOT NULL AND committer_email IS NOT NULL),
  edges AS (
    SELECT a, b FROM links WHERE a IN (SELECT node FROM nodes) AND b IN (SELECT node FROM nodes)
    UNION SELECT b, a FROM links
    WHERE a IN (SELECT node FROM nodes) AND b IN (SELECT node FROM nodes)),
  reach(node, other) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT r.node, e.b FROM reach r JOIN edges e ON r.other = e.a)
  SELECT node, min(other) AS cluster_key FROM reach GROUP BY node
)
"""

_MODELS["identity_clusters"] = (
    IDENTITY_CLUSTERS_SQL_BODY,
    ("contributor_activity", "stg_commits"),
)
CHECKED = tuple(n for n in _MODELS if n not in _HELPERS)


REVIEWER_LOAD_BODY = f"""
SELECT * FROM (
WITH human AS (
  SELECT reviewer_contributor_key AS k, reviewer_login, pr_number, submitted_at,
         CAST(date_trunc('month', {_local("submitted_at")}) AS DATE) AS m
  FROM (SELECT DISTINCT * FROM stg_reviews)
  WHERE reviewer_type = 'User' AND submitted_at IS NOT NULL AND reviewer_contributor_key IS NOT NULL),
firsts AS (
  SELECT arg_min(k, (submitted_at, k)) AS k, arg_min(m, (submitted_at, k)) AS m
  FROM human GROUP BY pr_number),
fc AS (SELECT k, m, count(*) AS first_reviews FROM firsts GROUP BY k, m),
pm AS (
  SELECT k, m, count(*) AS review_count, count(DISTINCT pr_number) AS prs_reviewed,
         arg_max(reviewer_login, (submitted_at, reviewer_login)) AS reviewer_login
  FROM human GROUP BY k, m)
SELECT pm.m AS review_month, pm.k AS reviewer_contributor_key, pm.reviewer_login,
       pm.review_count, pm.prs_reviewed, CAST(coalesce(fc.first_reviews, 0) AS BIGINT) AS first_reviews
FROM pm LEFT JOIN fc ON pm.k = fc.k AND pm.m = fc.m)
ORDER BY 1 DESC, 4 DESC, 2
"""

ISSUE_LABEL_RESOLUTION_BODY = f"""
SELECT label, count(*) AS issue_count,
       CAST(count_if(is_open) AS BIGINT) AS open_count,
       CAST(count_if(is_resolved AND hours_to_close >= 0) AS BIGINT) AS resolved_count,
       CAST(median(CASE WHEN is_resolved AND hours_to_close >= 0 THEN hours_to_close END) AS DOUBLE)
         AS median_hours_to_close,
       CAST(count_if(is_resolved AND hours_to_close >= 0 AND days_to_close <= 7) AS DOUBLE)
         / nullif(count_if(is_resolved AND hours_to_close >= 0), 0) AS pct_closed_within_7d
FROM fct_issues, unnest(label_names) AS t(label)
WHERE CAST(created_at AS DATE) >= {START}
GROUP BY label
ORDER BY issue_count DESC, label
"""

_MODELS["reviewer_load"] = (REVIEWER_LOAD_BODY, ("stg_reviews",))
_MODELS["issue_label_resolution"] = (ISSUE_LABEL_RESOLUTION_BODY, ("fct_issues",))
CHECKED = tuple(n for n in _MODELS if n not in _HELPERS)


PR_REVIEW_ROUNDS_BODY = f"""
SELECT pr_number, count(*) AS human_reviews,
       CAST(count_if(review_state = 'CHANGES_REQUESTED') AS BIGINT) AS changes_requested,
       CAST(count_if(review_state = 'CHANGES_REQUESTED' AND (fa IS NULL OR submitted_at < fa)) AS BIGINT)
         AS changes_requested_before_approval,
       min(submitted_at) AS first_review_at, min(fa) AS first_approval_at,
       {_hours("min(submitted_at)", "min(fa)")} AS hours_to_approval
FROM (SELECT pr_number, submitted_at, review_state,
             min(CASE WHEN review_state = 'APPROVED' THEN submitted_at END)
               OVER (PARTITION BY pr_number) AS fa
      FROM (SELECT DISTINCT * FROM stg_reviews) WHERE reviewer_type = 'User' AND submitted_at IS NOT NULL)
GROUP BY pr_number
ORDER BY pr_number
"""

_MODELS["pr_review_rounds"] = (PR_REVIEW_ROUNDS_BODY, ("stg_reviews",))
CHECKED = tuple(n for n in _MODELS if n not in _HELPERS)


REVIEW_TO_MERGE_LAG_BODY = f"""
SELECT creation_month, pr_size, count(*) AS merged_pr_count,
       CAST(median(lag) AS DOUBLE) AS median_lag_hours,
       CAST(count_if(lag <= 24) AS DOUBLE) / count(*) AS pct_merged_within_24h
FROM (
  SELECT CAST(date_trunc('month', {_local("p.created_at")}) AS DATE) AS creation_month,
         CASE WHEN p.additions_count + p.deletions_count <= 50 THEN 'small'
              WHEN p.additions_count + p.deletions_count <= 250 THEN 'medium'
              ELSE 'large' END AS pr_size,
         {_hours("a.first_approval_at", "p.merged_at")} AS lag
  FROM stg_pull_requests p
  JOIN (SELECT pr_number, min(submitted_at) AS first_approval_at FROM stg_reviews
        WHERE reviewer_type = 'User' AND review_state = 'APPROVED' AND submitted_at IS NOT NULL
        GROUP BY pr_number) a ON p.pr_number = a.pr_number
  WHERE p.is_draft = false AND p.author_type = 'User' AND p.is_merged
    AND CAST({_local("p.created_at")} AS DATE) >= {START})
GROUP BY 1, 2
ORDER BY 1 DESC, list_position(['small', 'medium', 'large'], pr_size)
"""

_MODELS["review_to_merge_lag"] = (REVIEW_TO_MERGE_LAG_BODY, ("stg_pull_requests", "stg_reviews"))
CHECKED = tuple(n for n in _MODELS if n not in _HELPERS)


STALE_OPEN_PRS_BODY = f"""
SELECT age_bucket, pr_size, count(*) AS open_pr_count,
       CAST(median(age_days) AS DOUBLE) AS median_age_days
FROM (
  SELECT CASE WHEN age_days <= 7 THEN 'up_to_7_days' WHEN age_days <= 30 THEN 'up_to_30_days'
              WHEN age_days <= 90 THEN 'up_to_90_days' ELSE 'over_90_days' END AS age_bucket,
         CASE WHEN additions_count + deletions_count <= 50 THEN 'small'
              WHEN additions_count + deletions_count <= 250 THEN 'medium'
              ELSE 'large' END AS pr_size,
         age_days
  FROM (
    SELECT *, {_days("created_at", "TIMESTAMPTZ '2026-03-01 00:00:00+00'")} AS age_days
    FROM stg_pull_requests
    WHERE author_type = 'User'
    QUALIFY row_number() OVER (PARTITION BY pr_id
      ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST,
               closed_at DESC NULLS LAST, additions_count DESC NULLS LAST,
               deletions_count DESC NULLS LAST) = 1)
  WHERE is_draft = false AND closed_at IS NULL AND created_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00')
GROUP BY 1, 2
ORDER BY list_position(['up_to_7_days', 'up_to_30_days', 'up_to_90_days', 'over_90_days'], age_bucket),
         list_position(['small', 'medium', 'large'], pr_size)
"""

_MODELS["stale_open_prs"] = (STALE_OPEN_PRS_BODY, ("stg_pull_requests",))
CHECKED = tuple(n for n in _MODELS if n not in _HELPERS)


def _newest_sql(table: str, staged: str, key: str) -> str:
    return f"""
SELECT s.* FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY updated_at DESC NULLS LAST, payload DESC) AS version
  FROM (SELECT s.*, r.payload FROM ({staged}) s POSITIONAL JOIN {table} r)) s
WHERE version = 1"""


EVENTS_BODY = f"""
SELECT event_id, pr_number, payload->>'event' AS event, CAST(payload->>'created_at' AS TIMESTAMPTZ) AS ts,
       payload->'requested_reviewer'->>'type' AS kind,
       {_key("CAST(payload->'requested_reviewer'->>'id' AS BIGINT)", "payload->'requested_reviewer'->>'login'", "payload->'requested_reviewer'->>'email'")} AS k
FROM (SELECT event_id, pr_number, payload FROM pr_timeline
      QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY payload DESC) = 1)
"""

ISSUE_FIRST_RESPONSE_BODY = f"""
SELECT issue_id, issue_number, created_at, first_response_at,
       {_hours("created_at", "first_response_at")} AS hours_to_first_response
FROM (
  SELECT i.*, (
    SELECT min(c.ts) FROM (
      SELECT issue_number AS n, payload->'user'->>'type' AS kind, CAST(payload->>'created_at' AS TIMESTAMPTZ) AS ts,
             {_key("CAST(payload->'user'->>'id' AS BIGINT)", "payload->'user'->>'login'", "payload->'user'->>'email'")} AS k
      FROM issue_comments) c
    WHERE c.n = i.issue_number AND c.kind = 'User' AND c.k IS NOT NULL
      AND c.k IS DISTINCT FROM i.author_contributor_key) AS first_response_at
  FROM newest_issues i WHERE author_type = 'User')
"""

REVIEW_REQUEST_RESPONSE_BODY = f"""
SELECT event_id, pr_number, k AS reviewer_key, ts AS requested_at, reviewed_at,
       {_hours("ts", "reviewed_at")} AS hours_to_review,
       CASE WHEN reviewed_at IS NOT NULL THEN 'reviewed' WHEN removed THEN 'removed' ELSE 'unanswered' END AS outcome
FROM (
  SELECT e.*,
    (SELECT min(r.submitted_at) FROM stg_reviews r
     WHERE r.pr_number = e.pr_number AND r.reviewer_contributor_key = e.k AND r.submitted_at >= e.ts) AS reviewed_at,
    EXISTS (SELECT 1 FROM timeline_changes x WHERE x.event = 'review_request_removed'
            AND x.pr_number = e.pr_number AND x.k = e.k AND x.ts >= e.ts) AS removed
  FROM timeline_changes e WHERE event = 'review_requested' AND kind = 'User')
"""

WEEKLY_BACKLOG_BODY = f"""
SELECT week_start, item_type,
       count_if(o = week_start) AS opened, count_if(c = week_start) AS closed,
       count_if(o <= week_start) - count_if(c <= week_start) AS open_at_end
FROM (
  WITH items AS (
    SELECT item_type, CAST(date_trunc('week', {_local("created_at")}) AS DATE) AS o,
           CAST(date_trunc('week', {_local("closed_at")}) AS DATE) AS c
    FROM (SELECT 'pull_request' AS item_type, author_type, created_at, closed_at FROM newest_prs WHERE NOT is_draft
          UNION ALL
          SELECT CASE WHEN list_contains(label_names, 'Bug') THEN 'bug' ELSE 'other_issue' END,
                 author_type, created_at, closed_at FROM newest_issues)
    WHERE author_type = 'User' AND created_at IS NOT NULL),
  weeks AS (
    SELECT CAST(unnest(generate_series(DATE '2024-12-30', max(greatest(o, c)), INTERVAL 7 DAY)) AS DATE) AS week_start
    FROM items),
  kinds AS (SELECT unnest(['pull_request', 'bug', 'other_issue']) AS item_type)
  SELECT week_start, kinds.item_type, o, c
  FROM weeks CROSS JOIN kinds LEFT JOIN items ON items.item_type = kinds.item_type)
GROUP BY ALL
"""

CONTRIBUTOR_RETENTION_BODY = f"""
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT k) AS active_contributors, count(DISTINCT k) / cohort_size AS retention
FROM (
  WITH active AS (
    SELECT contributor_key AS k, CAST(date_trunc('month', {_local("activity_at")}) AS DATE) AS m
    FROM contributor_activity
    WHERE contributor_type = 'User' AND contributor_key IS NOT NULL AND activity_at IS NOT NULL),
  cohorts AS (SELECT k, min(m) AS cohort_month FROM active GROUP BY k),
  sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1)
  SELECT * FROM active JOIN cohorts USING (k) JOIN sizes USING (cohort_month))
GROUP BY cohort_month, m, cohort_size
"""

BUG_SURVIVAL_CURVE_BODY = f"""
SELECT * FROM (
WITH bugs AS (
  SELECT CAST(date_trunc('quarter', {_local("created_at")}) AS DATE) AS q, closed_at IS NOT NULL AS done,
         greatest(0, {_days("created_at", "coalesce(closed_at, _extracted_at)")}) AS d
  FROM newest_issues
  WHERE author_type = 'User' AND list_contains(label_names, 'Bug')
    AND CAST({_local("created_at")} AS DATE) >= {START}
    AND (closed_at IS NULL OR (issue_state = 'closed' AND state_reason = 'completed'))),
steps AS (
  SELECT q, d, count(*) AS n, (SELECT count(*) FROM bugs b WHERE b.q = a.q AND b.d >= a.d) AS at_risk
  FROM bugs a WHERE done GROUP BY q, d)
SELECT q AS creation_quarter, d AS duration_days, n AS closed_bugs, at_risk,
       (SELECT product(1 - s.n / s.at_risk) FROM steps s WHERE s.q = t.q AND s.d <= t.d) AS share_open
FROM steps t)
"""

# Seconds of every PR are dealt out between its change points: each stretch has one draft state.
CYCLE_TIME_PHASES_BODY = f"""
SELECT pr_id, pr_number,
       coalesce(sum(us) FILTER (draft), 0) / 3600000000 AS draft_hours,
       coalesce(sum(us) FILTER (NOT draft AND NOT reviewed), 0) / 3600000000 AS waiting_hours,
       coalesce(sum(us) FILTER (NOT draft AND reviewed), 0) / 3600000000 AS reviewed_hours
FROM (
  WITH changes AS (SELECT * FROM timeline_changes
                   WHERE event IN ('convert_to_draft', 'ready_for_review') AND ts IS NOT NULL),
  prs AS (
    SELECT p.*, s.first_user_review_at AS r FROM newest_prs p LEFT JOIN pr_review_summary s USING (pr_number)
    WHERE author_type = 'User' AND NOT is_draft AND {_hours("created_at", "merged_at")} > 0),
  points AS (
    SELECT pr_id, created_at AS t FROM prs UNION SELECT pr_id, merged_at FROM prs
    UNION SELECT pr_id, r FROM prs WHERE r > created_at AND r < merged_at
    UNION SELECT pr_id, ts FROM prs JOIN changes USING (pr_number) WHERE ts > created_at AND ts < merged_at),
  stretches AS (
    SELECT pr_id, t, lead(t) OVER (PARTITION BY pr_id ORDER BY t) AS u FROM points)
  SELECT p.pr_id, p.pr_number, epoch_us(u) - epoch_us(t) AS us, coalesce(p.r <= t, false) AS reviewed,
         coalesce(
           (SELECT arg_max(event, (ts, event_id)) = 'convert_to_draft' FROM changes c
            WHERE c.pr_number = p.pr_number AND c.ts <= t),
           (SELECT arg_min(event, (ts, event_id)) = 'ready_for_review' FROM changes c
            WHERE c.pr_number = p.pr_number),
           false) AS draft
  FROM stretches JOIN prs p USING (pr_id) WHERE u IS NOT NULL)
GROUP BY pr_id, pr_number
"""

register("newest_prs", _newest_sql("pull_requests", STG_PULL_REQUESTS_SQL, "pr_id"))
register("newest_issues", _newest_sql("issues", STG_ISSUES_SQL, "issue_id"))
register("timeline_changes", EVENTS_BODY)
_HELPERS = _HELPERS + ("newest_prs", "newest_issues", "timeline_changes")
register("issue_first_response", ISSUE_FIRST_RESPONSE_BODY, "newest_issues")
register("review_request_response", REVIEW_REQUEST_RESPONSE_BODY, "timeline_changes", "stg_reviews")
register("weekly_backlog", WEEKLY_BACKLOG_BODY, "newest_prs", "newest_issues")
register("contributor_retention", CONTRIBUTOR_RETENTION_BODY, "contributor_activity")
register("bug_survival_curve", BUG_SURVIVAL_CURVE_BODY, "newest_issues")
register("cycle_time_phases", CYCLE_TIME_PHASES_BODY, "newest_prs", "pr_review_summary", "timeline_changes")
CHECKED = tuple(n for n in _MODELS if n not in _HELPERS)


OPEN_PR_NEXT_STEP_BODY = f"""
SELECT pr_id, pr_number,
       CASE WHEN revise IS NOT NULL THEN 'revise' WHEN approved IS NOT NULL THEN 'merge' ELSE 'review' END AS next_step,
       coalesce(revise, approved, requested, created_at) AS since
FROM (
  WITH requests AS (SELECT * FROM timeline_changes WHERE event = 'review_requested'),
  ranked AS (
    SELECT s.*, row_number() OVER (PARTITION BY s.pr_number, reviewer_contributor_key
                                   ORDER BY submitted_at DESC, review_id DESC, r.payload DESC) AS place
    FROM ({STG_REVIEWS_SQL}) s POSITIONAL JOIN reviews r
    WHERE reviewer_type = 'User' AND submitted_at IS NOT NULL AND reviewer_contributor_key IS NOT NULL
      AND review_state IN ('APPROVED', 'CHANGES_REQUESTED', 'DISMISSED')),
  standing AS (
    SELECT * FROM ranked d WHERE place = 1 AND NOT EXISTS (
      SELECT 1 FROM requests q
      WHERE q.pr_number = d.pr_number AND q.k = d.reviewer_contributor_key AND q.ts > d.submitted_at))
  SELECT p.pr_id, p.pr_number, p.created_at,
    (SELECT max(submitted_at) FROM standing d WHERE d.pr_number = p.pr_number AND review_state = 'CHANGES_REQUESTED'
       AND reviewer_contributor_key IS DISTINCT FROM p.author_contributor_key) AS revise,
    (SELECT max(submitted_at) FROM standing d WHERE d.pr_number = p.pr_number AND review_state = 'APPROVED'
       AND reviewer_contributor_key IS DISTINCT FROM p.author_contributor_key) AS approved,
    (SELECT max(ts) FROM requests q WHERE q.pr_number = p.pr_number) AS requested
  FROM newest_prs p WHERE author_type = 'User' AND NOT is_draft AND closed_at IS NULL)
"""

REVIEW_PARTNERS_BODY = """
SELECT * FROM (
WITH reviewed AS (
  SELECT DISTINCT pr_id, author_contributor_key AS a, reviewer_contributor_key AS r
  FROM newest_prs p JOIN stg_reviews s ON s.pr_number = p.pr_number
  WHERE p.author_type = 'User' AND NOT is_draft AND reviewer_type = 'User' AND submitted_at IS NOT NULL
    AND reviewer_contributor_key <> author_contributor_key)
SELECT a AS author_key, r AS reviewer_key, count(*) AS reviewed_prs,
       count(*) / (SELECT count(DISTINCT pr_id) FROM reviewed y WHERE y.a = x.a) AS share_of_author,
       (SELECT count(*) FROM reviewed y WHERE y.a = x.r AND y.r = x.a) AS returned_prs
FROM reviewed x GROUP BY a, r)
"""

CYCLE_TIME_REVISIONS_BODY = f"""
SELECT * FROM (
WITH prs AS (
  SELECT CAST(date_trunc('month', {_local("created_at")}) AS DATE) AS c,
         CAST(date_trunc('month', {_local("merged_at")}) AS DATE) AS m, {_hours("created_at", "merged_at")} AS h
  FROM newest_prs WHERE author_type = 'User' AND NOT is_draft AND CAST({_local("created_at")} AS DATE) >= {START}),
months AS (
  SELECT CAST(unnest(generate_series(min(c), max(greatest(c, m)), INTERVAL 1 MONTH)) AS DATE) AS as_of_month FROM prs)
SELECT c AS creation_month, as_of_month, count(*) AS opened_pr_count,
       count(*) FILTER (h > 0 AND m <= as_of_month) AS merged_pr_count,
       CAST(median(h) FILTER (h > 0 AND m <= as_of_month) AS DOUBLE) AS median_cycle_time_hours
FROM prs JOIN months ON as_of_month >= c GROUP BY c, as_of_month)
"""

register("open_pr_next_step", OPEN_PR_NEXT_STEP_BODY, "newest_prs", "timeline_changes")
register("review_partners", REVIEW_PARTNERS_BODY, "newest_prs", "stg_reviews")
register("cycle_time_revisions", CYCLE_TIME_REVISIONS_BODY, "newest_prs")
CHECKED = tuple(n for n in _MODELS if n not in _HELPERS)
