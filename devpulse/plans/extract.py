"""Extraction: load landed pages into the raw tables by full refresh.

Each raw table is rebuilt from the landed files and replaced atomically, so
a rerun with the same inputs gives the same table and a run stopped part-way
leaves the previous table whole. Unreadable pages are kept aside in a
quarantine table per feed, with their key, so nothing is dropped silently.
A document without its key stops the run before any table is replaced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.config import DEFAULTS, Settings
from devpulse.schemas import RAW_ENVELOPES
from devpulse.sources import landed as L
from devpulse.sources.raw import RAW_TABLES, Landed
from devpulse.sources.tables import Warehouse


def create_raw_tables(wh: Warehouse) -> list[str]:
    """Create the raw schema and its four tables if absent; list the tables."""
    for name in RAW_TABLES:
        wh.create_empty("raw", name, RAW_ENVELOPES[name])
    return wh.tables("raw")


def _envelope(rows: DataFrame, key: Column, load_time: dt.datetime, *extra: Column) -> DataFrame:
    return rows.select(key, *extra, "payload", F.lit(load_time).cast("timestamp").alias("_extracted_at"))


def pull_request_rows(
    landed: Landed, since: dt.datetime, load_time: dt.datetime
) -> DataFrame:
    """Rows the raw PR table gets: listed PRs since the start, details overlaid."""
    docs = L.prs_updated_since(landed.pr_pages, since)
    over = L.overlay_details(docs, landed.pr_details)
    key = L.require_key(F.col("pr_id"), "id").cast("string").alias("id")
    return _envelope(over, key, load_time)


def issue_rows(landed: Landed, since: dt.datetime, load_time: dt.datetime) -> DataFrame:
    """Rows the raw issue table gets: feed items that are not PRs, since the start."""
    docs = L.updated_since(L.issue_feed_without_prs(landed.issue_pages), since)
    key = L.require_key(F.col("issue_id"), "id").cast("string").alias("id")
    return _envelope(docs.withColumnRenamed("element", "payload"), key, load_time)


def commit_rows(landed: Landed, since: dt.datetime, load_time: dt.datetime) -> DataFrame:
    """Rows the raw commit table gets: commits committed on or after the start."""
    docs = L.commit_elements(landed.commit_pages, since)
    key = L.require_key(F.col("sha"), "sha").alias("sha")
    return _envelope(docs.withColumnRenamed("element", "payload"), key, load_time)


def review_rows(
    landed: Landed, kept_prs: DataFrame, load_time: dt.datetime
) -> DataFrame:
    """Rows the raw review table gets: every page of each kept PR, stamped."""
    reviews = L.review_parent_attach(landed.review_pages, kept_prs)
    stamped = reviews.withColumn("payload", L.with_parent_key("element", "pr_number"))
    key = L.require_key(F.col("review_id"), "id").cast("string").alias("id")
    return _envelope(stamped, key, load_time, F.col("pr_number").cast("string").alias("pr_number"))


def quarantine(wh: Warehouse, landed: Landed, feed: str) -> None:
    """Keep the unreadable pages of a feed aside, with their keys."""
    pages = getattr(landed, feed)
    keys = [c for c in pages.columns if c not in ("fetched_at", "body")]
    wh.publish_table(L.unreadable_pages(pages, *keys), "raw", f"quarantine_{feed}")


def load_pull_requests(
    wh: Warehouse, landed: Landed, load_time: dt.datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    table = wh.publish_table(
        pull_request_rows(landed, settings.extraction_start, load_time), "raw", "pull_requests"
    )
    quarantine(wh, landed, "pr_pages")
    return table


def load_issues(
    wh: Warehouse, landed: Landed, load_time: dt.datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    table = wh.publish_table(
        issue_rows(landed, settings.extraction_start, load_time), "raw", "issues"
    )
    quarantine(wh, landed, "issue_pages")
    return table


def load_commits(
    wh: Warehouse, landed: Landed, load_time: dt.datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    table = wh.publish_table(
        commit_rows(landed, settings.extraction_start, load_time), "raw", "commits"
    )
    quarantine(wh, landed, "commit_pages")
    return table


def kept_pull_requests(raw_prs: DataFrame) -> DataFrame:
    """PR numbers in a loaded raw PR table."""
    return raw_prs.select(F.get_json_object("payload", "$.number").cast("int").alias("pr_number"))


def load_reviews(wh: Warehouse, landed: Landed, load_time: dt.datetime) -> DataFrame:
    """Reviews of the PRs in the loaded raw PR table (so PRs must load first)."""
    prs = wh.table("raw", "pull_requests")
    table = wh.publish_table(
        review_rows(landed, kept_pull_requests(prs), load_time), "raw", "reviews"
    )
    quarantine(wh, landed, "review_pages")
    return table


def extract_load_all(
    spark: SparkSession,
    wh: Warehouse,
    landed: Landed,
    load_time: dt.datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Create the raw tables if absent, then load PRs, issues, commits, reviews."""
    create_raw_tables(wh)
    written = {
        "pull_requests": load_pull_requests(wh, landed, load_time, settings),
        "issues": load_issues(wh, landed, load_time, settings),
        "commits": load_commits(wh, landed, load_time, settings),
        "reviews": load_reviews(wh, landed, load_time),
    }
    counts = [(name, t.count(), load_time) for name, t in written.items()]
    return spark.createDataFrame(
        counts, "table_name string, row_count bigint, extracted_at timestamp"
    )


# Views of written tables with fields read back from the payload -------------


def read_back_pull_requests(table: DataFrame) -> DataFrame:
    return table.select(
        "id",
        F.get_json_object("payload", "$.number").cast("int").alias("pr_number"),
        F.get_json_object("payload", "$.updated_at").cast("timestamp").alias("updated_at"),
        "payload",
        "_extracted_at",
    )


def read_back_issues(table: DataFrame) -> DataFrame:
    return table.select(
        "id",
        F.get_json_object("payload", "$.number").cast("int").alias("issue_number"),
        F.get_json_object("payload", "$.updated_at").cast("timestamp").alias("updated_at"),
        "payload",
        "_extracted_at",
    )


def read_back_commits(table: DataFrame) -> DataFrame:
    return table.select(
        "sha",
        F.get_json_object("payload", "$.commit.committer.date")
        .cast("timestamp")
        .alias("committed_at"),
        "payload",
        "_extracted_at",
    )
