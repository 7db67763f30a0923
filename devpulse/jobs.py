"""Runnable jobs: each takes a Spark session and a data folder.

The folder holds the raw envelope tables (``pull_requests``, ``reviews``,
``issues``, ``commits``) and the landed files of the next run as Parquet.
Jobs whose result is a published model write it to a warehouse under the
cluster's shared folder (``spark.checkpoint.dir``) and return the table as
written.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.config import DEFAULTS, Settings
from devpulse.models import Models
from devpulse.operators import (
    contributors,
    drift,
    flow,
    identity,
    kpis,
    merge_model,
    quality,
    reports,
    teamwork,
    workload,
)
from devpulse.plans import changes, checks, extract, history, refresh, report, transform, upsert
from devpulse.schemas import HISTORY_TABLES
from devpulse.session import ensure_checkpoint_dir, prepare, run_id, shared_dir
from devpulse.sources import landed as L
from devpulse.sources.raw import Landed, Raw, scan_table
from devpulse.sources.tables import Warehouse
from devpulse.streaming import landing


def models(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> Models:
    """The model graph over the raw tables in ``data_dir``."""
    prepare(spark)
    return Models(Raw.load(spark, data_dir), settings)


def warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """The warehouse that holds the models built from ``data_dir``."""
    tag = hashlib.md5(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return Warehouse.in_shared_dir(spark, f"devpulse_{tag}")


def _publish(spark, data_dir, df: DataFrame, layer: str, name: str) -> DataFrame:
    return warehouse(spark, data_dir).publish_table(df, layer, name)


# Staging ------------------------------------------------------------------


def stg_pull_requests(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Raw PR documents flattened to one typed row each."""
    return models(spark, data_dir, settings).stg_pull_requests


def stg_reviews(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Raw review documents flattened to one typed row each."""
    return models(spark, data_dir, settings).stg_reviews


def stg_issues(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Raw issue documents flattened, with assignee, reactions and label names."""
    return models(spark, data_dir, settings).stg_issues


def stg_commits(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Raw commit documents flattened, keeping the payload, with two identity keys."""
    return models(spark, data_dir, settings).stg_commits


# Facts and KPIs -----------------------------------------------------------


def pr_review_summary(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Per PR number: first human review, first bot review, count of all reviews."""
    return models(spark, data_dir, settings).pr_review_summary


def fct_pull_requests(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """The PR fact (human, non-draft PRs with durations and size), written as a table."""
    m = models(spark, data_dir, settings)
    return _publish(spark, data_dir, m.fct_pull_requests, "marts", "fct_pull_requests")


def fct_issues(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """The issue fact (human-authored issues with close times and bucket), written as a table."""
    m = models(spark, data_dir, settings)
    return _publish(spark, data_dir, m.fct_issues, "marts", "fct_issues")


def kpi_cycle_time(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Monthly cycle time by size, written as a table, newest month first."""
    m = models(spark, data_dir, settings)
    t = _publish(spark, data_dir, m.kpi_cycle_time, "kpi", "kpi_cycle_time")
    return kpis.sort_by_size(t, "creation_month")


def kpi_time_to_first_review(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Monthly wait for the first human review, written as a table."""
    m = models(spark, data_dir, settings)
    t = _publish(spark, data_dir, m.kpi_time_to_first_review, "kpi", "kpi_time_to_first_review")
    return t.orderBy(F.col("creation_month").desc())


def kpi_bug_resolution_time(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Quarterly completed-bug resolution times, written as a table."""
    m = models(spark, data_dir, settings)
    t = _publish(spark, data_dir, m.kpi_bug_resolution_time, "kpi", "kpi_bug_resolution_time")
    return t.orderBy(F.col("creation_quarter").desc())


def kpi_bug_resolution_buckets(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Weekly counts of completed or open bugs per resolution bucket, as a table."""
    m = models(spark, data_dir, settings)
    t = _publish(
        spark, data_dir, m.kpi_bug_resolution_buckets, "kpi", "kpi_bug_resolution_buckets"
    )
    return t.orderBy(F.col("creation_week").desc(), "resolution_bucket")


def approx_cycle_time_medians(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """The cycle-time KPI with sketch-based medians for very long histories."""
    m = models(spark, data_dir, settings)
    return kpis.approx_cycle_time_medians(m.fct_pull_requests, m.settings)


# Contributors -------------------------------------------------------------


def contributor_activity(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Every contributor appearance across the six roles."""
    return models(spark, data_dir, settings).contributor_activity


def contributor_role_stats(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Per contributor key and role: row count and earliest activity."""
    return models(spark, data_dir, settings).contributor_role_stats


def contributors_spine(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """One row per contributor key with its latest attributes."""
    return models(spark, data_dir, settings).contributors_spine


def dim_contributors(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """The contributor dimension, written as a table."""
    m = models(spark, data_dir, settings)
    return _publish(spark, data_dir, m.dim_contributors, "marts", "dim_contributors")


def contributor_login_history(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Every login each contributor key used, to trace renames."""
    return contributors.contributor_login_history(models(spark, data_dir, settings).contributor_activity)


def approx_distinct_contributors_monthly(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Approximate active contributors per UTC month and role."""
    return contributors.approx_distinct_contributors_monthly(
        models(spark, data_dir, settings).contributor_activity
    )


# Reports ------------------------------------------------------------------


def pr_label_rows(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """One row per PR and label element."""
    return reports.pr_label_rows(models(spark, data_dir, settings).stg_pull_requests)


def label_frequency(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Issues per label since the KPI start, most used first."""
    m = models(spark, data_dir, settings)
    return reports.label_frequency(m.fct_issues, m.settings)


def cycle_time_pivot(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Cycle-time medians, one row per month, small and medium side by side."""
    return reports.cycle_time_pivot(models(spark, data_dir, settings).kpi_cycle_time)


def bug_bucket_pivot(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """The last six months of weekly bug buckets as one row per week."""
    m = models(spark, data_dir, settings)
    return reports.bug_bucket_pivot(
        m.kpi_bug_resolution_buckets, settings.as_of.date(), m.settings
    )


def review_wait_trend(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Monthly first-review series with the 24-hour share in percent."""
    return reports.review_wait_trend(models(spark, data_dir, settings).kpi_time_to_first_review)


def bug_resolution_trend(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Quarterly bug-resolution series with the 7-day share in percent."""
    return reports.bug_resolution_trend(models(spark, data_dir, settings).kpi_bug_resolution_time)


def _pr_report(fn):
    def job(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
        m = models(spark, data_dir, settings)
        return fn(m.fct_pull_requests, m.settings)

    job.__doc__ = fn.__doc__
    return job


def _issue_report(fn):
    def job(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
        m = models(spark, data_dir, settings)
        return fn(m.fct_issues, m.settings)

    job.__doc__ = fn.__doc__
    return job


pr_size_percentiles = _pr_report(reports.pr_size_percentiles)
approx_pr_size_percentiles = _pr_report(reports.approx_pr_size_percentiles)
cycle_time_outlier_share = _pr_report(reports.cycle_time_outlier_share)
pr_size_profile = _pr_report(reports.pr_size_profile)
cycle_time_profile = _pr_report(reports.cycle_time_profile)
review_wait_profile = _pr_report(reports.review_wait_profile)
pr_size_histogram = _pr_report(reports.pr_size_histogram)
pr_size_density = _pr_report(reports.pr_size_density)
cycle_time_histogram = _pr_report(reports.cycle_time_histogram)
cycle_time_density = _pr_report(reports.cycle_time_density)
review_wait_histogram = _pr_report(reports.review_wait_histogram)
review_wait_density = _pr_report(reports.review_wait_density)
bug_resolution_profile = _issue_report(reports.bug_resolution_profile)
bug_resolution_histogram = _issue_report(reports.bug_resolution_histogram)
bug_resolution_density = _issue_report(reports.bug_resolution_density)


# Quality checks -------------------------------------------------------------


def _model_frames(m: Models) -> dict[str, DataFrame]:
    return {
        name: getattr(m, name)
        for name in (
            "stg_pull_requests", "stg_reviews", "stg_issues", "stg_commits",
            "contributors_spine", "dim_contributors", "fct_pull_requests", "fct_issues",
        )
    }


def _checked(spark: SparkSession, data_dir: str, settings: Settings, name: str, check) -> DataFrame:
    """Run a multi-model check with staging parsed once, and keep its result as a table."""
    m = models(spark, data_dir, settings)
    with transform.staged_once(m):
        return warehouse(spark, data_dir).publish_table(check(_model_frames(m)), "tests", name)


def check_not_null_keys(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Not-null tests on the ten tested key and time columns."""
    return _checked(spark, data_dir, settings, "check_not_null_keys", quality.check_not_null)


def check_unique_keys(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Key values occurring more than once in the eight tested models."""
    return _checked(spark, data_dir, settings, "check_unique_keys", quality.check_unique)


def check_pr_state_values(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """PR states other than open and closed, with row counts."""
    return quality.check_accepted_values(models(spark, data_dir, settings).stg_pull_requests, "pr_state")


def check_author_relationships(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Fact author keys missing from the contributor dimension."""
    return _checked(spark, data_dir, settings, "check_author_relationships", quality.check_relationships)


def check_merged_before_created(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Staged PRs merged strictly before they were created."""
    return quality.check_time_order(models(spark, data_dir, settings).stg_pull_requests)


def source_freshness(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Freshness status of the four raw tables at the reporting time."""
    m = models(spark, data_dir, settings)
    raws = {t: m.raw.table(t) for t in ("pull_requests", "reviews", "issues", "commits")}
    return quality.check_freshness(raws, settings.as_of, m.settings)


# Plans ----------------------------------------------------------------------


def build_all_models(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Build all twelve models (views and atomically replaced tables)."""
    m = models(spark, data_dir, settings)
    return transform.build_all_models(spark, m.raw, warehouse(spark, data_dir), m.settings)


def run_data_tests(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the models, then run the 26 tests; one status row each."""
    m = models(spark, data_dir, settings)
    return checks.run_data_tests(
        spark, m.raw, warehouse(spark, data_dir), settings.as_of, m.settings
    )


# Landed files, extraction and incremental loads ------------------------------


def landed(spark: SparkSession, data_dir: str) -> Landed:
    """The landed files of the next run in ``data_dir``."""
    prepare(spark)
    return Landed.load(spark, data_dir)


def landed_pr_documents(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Listed PR documents; unreadable pages are reported in a quarantine table."""
    pages = landed(spark, data_dir).pr_pages
    warehouse(spark, data_dir).publish_table(
        L.unreadable_pages(pages, "page_id"), "raw", "quarantine_pr_pages"
    )
    return L.landed_pr_documents(pages)


def prs_updated_since(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Listed PR documents updated on or after the extraction start."""
    docs = L.prs_updated_since(landed(spark, data_dir).pr_pages, settings.extraction_start)
    return docs.drop("element")


def issue_feed_without_prs(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Issue feed items that are not pull requests."""
    return L.issue_feed_without_prs(landed(spark, data_dir).issue_pages).drop("element")


def pr_detail_overlay(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Listed PR documents completed with fields from their latest detail."""
    ld = landed(spark, data_dir)
    return L.pr_detail_overlay(ld.pr_pages, ld.pr_details)


def review_parent_attach(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Reviews of the extracted PRs, every page, stamped with the PR number."""
    ld = landed(spark, data_dir)
    kept = L.prs_updated_since(ld.pr_pages, settings.extraction_start)
    return L.review_parent_attach(ld.review_pages, kept).drop("element")


def extract_load_pull_requests(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Full refresh of the raw PR table from landed pages and details."""
    wh = warehouse(spark, data_dir)
    t = extract.load_pull_requests(wh, landed(spark, data_dir), settings.as_of, settings)
    return extract.read_back_pull_requests(t)


def extract_load_issues(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Full refresh of the raw issue table from the landed feed."""
    wh = warehouse(spark, data_dir)
    t = extract.load_issues(wh, landed(spark, data_dir), settings.as_of, settings)
    return extract.read_back_issues(t)


def extract_load_commits(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Full refresh of the raw commit table from landed pages."""
    wh = warehouse(spark, data_dir)
    t = extract.load_commits(wh, landed(spark, data_dir), settings.as_of, settings)
    return extract.read_back_commits(t)


def extract_load_reviews(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Full refresh of the raw review table for the extracted PRs."""
    wh = warehouse(spark, data_dir)
    ld = landed(spark, data_dir)
    extract.load_pull_requests(wh, ld, settings.as_of, settings)
    return extract.load_reviews(wh, ld, settings.as_of)


def extract_load_all(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Create the raw tables if absent, then load all four from landed files."""
    wh = warehouse(spark, data_dir)
    return extract.extract_load_all(spark, wh, landed(spark, data_dir), settings.as_of, settings)


def live_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """The warehouse whose raw tables start as those in ``data_dir`` and keep every later merge.

    It is apart from the one that other jobs write to.
    """
    return Warehouse.in_shared_dir(spark, warehouse(spark, data_dir).namespace + "_live")


def _upsert(spark, data_dir, settings: Settings, table: str) -> DataFrame:
    """Merge landed documents into a raw table in place and return the table with its bookkeeping columns."""
    seed = Raw.load(prepare(spark), data_dir)
    files = landed(spark, data_dir)
    return upsert.upsert_in_place(live_warehouse(spark, data_dir), seed, files, (table,), settings)[table]


def _merged_arrivals(spark, data_dir, settings: Settings, table: str, files: Landed) -> DataFrame:
    """Publish a raw table of ``data_dir`` with all arrivals of a continuous load merged in."""
    merged = upsert.merge_table(table, Raw.load(prepare(spark), data_dir), files, settings)
    return warehouse(spark, data_dir).publish_table(merged, "raw", f"{table}_merged")


def upsert_raw_pull_requests(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Merge landed PRs into the stored raw PRs, newest version per id."""
    return _upsert(spark, data_dir, settings, "pull_requests")


def upsert_raw_issues(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Merge the landed issue feed into the stored raw issues."""
    return _upsert(spark, data_dir, settings, "issues")


def upsert_raw_reviews(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Merge landed reviews into the stored raw reviews; refetched ones replace."""
    return _upsert(spark, data_dir, settings, "reviews")


def upsert_raw_commits(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Append landed commits the stored raw commits lack."""
    return _upsert(spark, data_dir, settings, "commits")


def refresh_warehouse(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Merge landed files into the warehouse's raw tables, rebuild and test the models, return the KPIs."""
    wh = live_warehouse(spark, data_dir)
    seed = Raw.load(prepare(spark), data_dir)
    return refresh.refresh_warehouse(spark, wh, seed, landed(spark, data_dir), settings)


def model_changes(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """What merging the landed files into the stored raw tables would change in each model; no model is published."""
    before = models(spark, data_dir, settings)
    after = Models(changes.merged_raw(before.raw, landed(spark, data_dir), settings), settings)
    with transform.staged_once(before), transform.staged_once(after):
        return _publish(spark, data_dir, changes.model_changes(before, after), "tests", "model_changes")


def snapshot_history(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Add stored and landed versions of PRs and issues to the history and return it with times of validity."""
    seed = Raw.load(prepare(spark), data_dir)
    return history.snapshot_history(history.extend_history(live_warehouse(spark, data_dir), seed, landed(spark, data_dir), settings))


# Continuous loads -------------------------------------------------------------


def _arrived(spark: SparkSession, data_dir: str, job: str, *feeds: str) -> Landed:
    """Take in what has landed in ``data_dir`` since the job's last start; unreadable pages go aside."""
    prepare(spark)
    wh = warehouse(spark, data_dir)
    files = landing.arrived(spark, data_dir, f"{shared_dir(spark)}/streams/{wh.namespace}/{job}", *feeds)
    for feed in feeds:
        if feed != "pr_details":
            extract.quarantine(wh, files, feed)
    return files


def stream_landed_pull_requests(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Continuous load of PR pages and details into the merged raw PR table."""
    files = _arrived(spark, data_dir, "pull_requests", "pr_pages", "pr_details")
    return _merged_arrivals(spark, data_dir, settings, "pull_requests", files)


def stream_landed_issues(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Continuous load of the issue feed into the merged raw issue table."""
    files = _arrived(spark, data_dir, "issues", "issue_pages")
    return _merged_arrivals(spark, data_dir, settings, "issues", files)


def streaming_review_kpi(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """The first-review KPI kept current while PR and review pages land."""
    files = _arrived(spark, data_dir, "review_kpi", "pr_pages", "pr_details", "review_pages")
    stored = Raw.load(spark, data_dir)
    prs, reviews = (upsert.merge_table(t, stored, files, settings) for t in ("pull_requests", "reviews"))
    kpi = Models(Raw(prs, reviews, None, None), settings).kpi_time_to_first_review
    t = _publish(spark, data_dir, kpi, "kpi", "streaming_review_kpi")
    return t.orderBy(F.col("creation_month").desc())


def streaming_bug_buckets(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """The weekly bug buckets kept current while issue pages land."""
    files = _arrived(spark, data_dir, "bug_buckets", "issue_pages")
    issues = upsert.merge_table("issues", Raw.load(spark, data_dir), files, settings)
    kpi = Models(Raw(None, None, issues, None), settings).kpi_bug_resolution_buckets
    t = _publish(spark, data_dir, kpi, "kpi", "streaming_bug_buckets")
    return t.orderBy(F.col("creation_week").desc(), "resolution_bucket")


def identity_clusters(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Contributor keys grouped into accounts via id-email links of commits."""
    m = models(spark, data_dir, settings)
    ensure_checkpoint_dir(spark)
    return identity.identity_clusters(m.contributor_activity, m.stg_commits)


def merge_outcome_model(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Fit the merge model on earlier closed PRs and score the later ones."""
    m = models(spark, data_dir, settings)
    model_dir = f"{warehouse(spark, data_dir).root}/models/merge_outcome/v-{run_id()}"
    return merge_model.train_and_score(m.stg_pull_requests, model_dir, m.settings)


def schema_drift_report(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Payload fields added, missing or retyped against the declared schemas."""
    raw = Raw.load(prepare(spark), data_dir)
    return drift.schema_drift_report(
        spark, {t: raw.table(t) for t in ("pull_requests", "reviews", "issues", "commits")}
    )


def notebook_report(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the models and publish every report table for the reporting date."""
    m = models(spark, data_dir, settings)
    return report.notebook_report(
        spark, m.raw, warehouse(spark, data_dir), settings.as_of.date(), m.settings
    )


def reviewer_load(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Monthly review load per human reviewer."""
    m = models(spark, data_dir, settings)
    return workload.reviewer_load(m.stg_reviews, m.settings)


def issue_label_resolution(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Per-label issue counts and close times since the KPI start."""
    m = models(spark, data_dir, settings)
    return workload.issue_label_resolution(m.fct_issues, m.settings)


def pr_review_rounds(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Per reviewed PR: change requests before the first approval and time to approve."""
    m = models(spark, data_dir, settings)
    return workload.pr_review_rounds(m.stg_reviews, m.settings)


def review_to_merge_lag(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Monthly hours from first human approval to merge, by PR size."""
    m = models(spark, data_dir, settings)
    return workload.review_to_merge_lag(m.stg_pull_requests, m.stg_reviews, m.settings)


def stale_open_prs(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Open human PRs at the reporting time by age bucket and size."""
    m = models(spark, data_dir, settings)
    return workload.stale_open_prs(m.stg_pull_requests, settings.as_of, m.settings)


# Flow of work -------------------------------------------------------------------


def _history(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return scan_table(spark, data_dir, name, HISTORY_TABLES[name])


def issue_first_response(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Hours from each issue's creation to its first comment by another person."""
    m = models(spark, data_dir, settings)
    return flow.issue_first_response(m.issue_versions, _history(spark, data_dir, "issue_comments"), m.settings)


def cycle_time_phases(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Draft, waiting and reviewed hours of each merged PR."""
    m = models(spark, data_dir, settings)
    return flow.cycle_time_phases(
        m.pr_versions, m.stg_reviews, _history(spark, data_dir, "pr_timeline"), m.settings
    )


def review_request_response(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """How soon each person who was asked for a review gave one."""
    m = models(spark, data_dir, settings)
    return flow.review_request_response(_history(spark, data_dir, "pr_timeline"), m.stg_reviews, m.settings)


def weekly_backlog(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Opened, closed and still open PRs, bugs and other issues per week."""
    m = models(spark, data_dir, settings)
    return flow.weekly_backlog(m.pr_versions, m.issue_versions, m.settings)


def contributor_retention(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Share of each month's newcomers who were active again in later months."""
    m = models(spark, data_dir, settings)
    return flow.contributor_retention(m.contributor_activity, m.settings)


def bug_survival_curve(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Share of each quarter's bugs still open after so many days."""
    m = models(spark, data_dir, settings)
    return flow.bug_survival_curve(m.issue_versions, m.settings)


# Teamwork -----------------------------------------------------------------------


def open_pr_next_step(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """What each open PR waits for, and since when."""
    m = models(spark, data_dir, settings)
    return teamwork.open_pr_next_step(m.pr_versions, m.review_versions, _history(spark, data_dir, "pr_timeline"), m.settings)


def review_partners(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Who reviews whose PRs, and whether it is mutual."""
    m = models(spark, data_dir, settings)
    return teamwork.review_partners(m.pr_versions, m.stg_reviews, m.settings)


def cycle_time_revisions(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """How each month's median cycle time changed while its slow PRs merged."""
    m = models(spark, data_dir, settings)
    return teamwork.cycle_time_revisions(m.pr_versions, m.settings)
