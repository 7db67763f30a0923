"""Contributor identity: activity across six roles, the spine and the dimension.

Everything here is keyed by ``contributor_key``. A few accounts (a merge bot,
a review bot) hold a large share of all activity, so every per-key result is
a hash or sort aggregate with a map-side partial step: a hot key is folded
inside each task before the shuffle and never lands whole in one task. The
spine's "latest row" is a ``max`` over an ordered struct for the same reason,
instead of a window that would sort all of a hot key's rows in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLES = ("pr_author", "reviewer", "issue_author", "assignee", "commit_author", "committer")



def _appearance(role: str, who: str, at: str) -> str:
    """An appearance in a role, from the staged columns whose names begin with ``who``."""
    return (
        f"struct('{role}' AS role, {who}_contributor_key AS contributor_key, {who}_type AS contributor_type,"
        f" {who}_id AS github_id, {who}_login AS login, {at} AS activity_at)"
    )


#: The appearances in one row of each staging model: PRs, reviews, issues, commits.
#: Issues and commits each yield two roles from one scan. Assignee rows exist only for issues
#: with an assignee key; rows of other roles stay even when their key is NULL.
APPEARANCES = (
    f"inline(array({_appearance('pr_author', 'author', 'created_at')}))",
    f"inline(array({_appearance('reviewer', 'reviewer', 'submitted_at')}))",
    f"""inline(filter(
  array({_appearance('issue_author', 'author', 'created_at')}, {_appearance('assignee', 'assignee', 'created_at')}),
  a -> a.role != 'assignee' OR a.contributor_key IS NOT NULL
))""",
    f"inline(array({_appearance('commit_author', 'author', 'authored_at')}, {_appearance('committer', 'committer', 'committed_at')}))",
)


def activity_sql(prs: str, reviews: str, issues: str, commits: str) -> str:
    """Every appearance of a contributor, repeats kept, from the four staging models."""
    sources = (prs, reviews, issues, commits)
    return "\nUNION ALL\n".join(f"SELECT {a} FROM {s}" for a, s in zip(APPEARANCES, sources, strict=True))


def spine_sql(activity: str) -> str:
    """One row per key with the attributes and time of its latest activity.

    NULL orders below every value, so the greatest struct has the greatest time and, among
    equal times, the greatest login, then type, then id, each with NULLs last.
    """
    return f"""
SELECT contributor_key, latest.contributor_type AS contributor_type, latest.github_id AS github_id, latest.login AS login,
  latest.activity_at AS last_activity_at
FROM (
  SELECT contributor_key, max(struct(activity_at, login, contributor_type, github_id)) AS latest
  FROM {activity} WHERE contributor_key IS NOT NULL GROUP BY contributor_key
)"""


def contributor_activity(
    stg_prs: DataFrame, stg_reviews: DataFrame, stg_issues: DataFrame, stg_commits: DataFrame
) -> DataFrame:
    """Every appearance of a contributor in one of six roles.

    The frames are not passed to ``spark.sql``: it drops its arguments' views when it is done,
    and dropping a view also discards the persisted rows of its frame.
    """
    frames = (stg_prs, stg_reviews, stg_issues, stg_commits)
    return reduce(DataFrame.union, [f.selectExpr(a) for a, f in zip(APPEARANCES, frames, strict=True)])


def keyed(activity: DataFrame) -> DataFrame:
    """Activity rows that carry an identity."""
    return activity.filter(F.col("contributor_key").isNotNull())


def role_stats(activity: DataFrame) -> DataFrame:
    """Per key and role with rows: row count and earliest non-null activity."""
    return keyed(activity).groupBy("contributor_key", "role").agg(
        F.count(F.lit(1)).alias("activity_count"),
        F.min("activity_at").alias("first_activity_at"),
    )


def _latest() -> Column:
    """Newest appearance: greatest time, NULL times last, ties by login, type, id.

    Spark orders NULL below every value, so ``max`` of this struct picks the
    greatest time and, among equal times, the greatest login, then type, then
    id, each with NULLs last.
    """
    return F.max(
        F.struct(
            F.col("activity_at"),
            F.col("login"),
            F.col("contributor_type"),
            F.col("github_id"),
        )
    ).alias("latest")


def contributors_spine(activity: DataFrame) -> DataFrame:
    """One row per key with the attributes and time of its latest activity."""
    return activity.sparkSession.sql(spine_sql("{activity}"), activity=activity)


_DIM_COUNTS = (
    ("pr_author", "pull_request_count", "is_pr_author"),
    ("issue_author", "issue_count", "is_issue_author"),
    ("assignee", "assigned_issue_count", "is_assignee"),
    ("reviewer", "review_count", "is_reviewer"),
    ("commit_author", "commit_count", "is_commit_author"),
    ("committer", "commits_committed_count", "is_committer"),
)


def dim_contributors(activity: DataFrame) -> DataFrame:
    """Spine attributes, six role flags and counts, first and last activity.

    Spine and role statistics come from one aggregate over the activity, so
    the dimension costs a single shuffle instead of a window plus six joins.
    The earliest of the per-role first times is the earliest time overall.
    """
    role = F.col("role")
    agg = keyed(activity).groupBy("contributor_key").agg(
        _latest(),
        *[F.count_if(role == F.lit(r)).alias(n) for r, n, _ in _DIM_COUNTS],
        F.min("activity_at").alias("first_activity_at"),
    )
    return agg.select(
        "contributor_key",
        F.col("latest.github_id").alias("github_id"),
        F.col("latest.login").alias("login"),
        F.col("latest.contributor_type").alias("contributor_type"),
        *[(F.col(n) > 0).alias(flag) for _, n, flag in _DIM_COUNTS],
        *[F.col(n).cast("bigint").alias(n) for _, n, _ in _DIM_COUNTS],
        "first_activity_at",
        F.col("latest.activity_at").alias("last_activity_at"),
    )


def contributor_login_history(activity: DataFrame) -> DataFrame:
    """Every login each key has used, first and last seen, to trace renames."""
    rows = keyed(activity).filter(F.col("login").isNotNull())
    per_login = rows.groupBy("contributor_key", "login").agg(
        F.min("activity_at").alias("first_seen_at"),
        F.max("activity_at").alias("last_seen_at"),
        F.count(F.lit(1)).alias("activity_count"),
    )
    # One row per (key, login) is small, so counting logins per key over a
    # window sorts only the aggregated rows.
    logins = F.count(F.lit(1)).over(Window.partitionBy("contributor_key"))
    return per_login.select(
        "contributor_key", "login", "first_seen_at", "last_seen_at", "activity_count",
        logins.alias("logins_for_key"),
    )


def approx_distinct_contributors_monthly(
    activity: DataFrame, relative_error: float = 0.01
) -> DataFrame:
    """Approximate distinct active keys per UTC month and role, and per month.

    HyperLogLog++ sketches merge across tasks, so memory per group is fixed
    whatever the number of contributors. Both grains come from one grouping
    sets aggregate, i.e. one shuffle.
    """
    rows = keyed(activity).filter(F.col("activity_at").isNotNull())
    month = F.trunc(F.to_date("activity_at"), "month").alias("activity_month")
    agg = rows.select(month, "role", "contributor_key").rollup("activity_month", "role").agg(
        F.approx_count_distinct("contributor_key", relative_error).alias("contributors"),
        F.grouping_id().alias("gid"),
    )
    return (
        agg.filter(F.col("gid") < 3)
        .select(
            "activity_month",
            F.when(F.col("gid") == 1, F.lit("all")).otherwise(F.col("role")).alias("role"),
            F.greatest(F.col("contributors"), F.lit(1)).cast("bigint").alias("contributors"),
        )
        .orderBy("activity_month", "role")
    )
