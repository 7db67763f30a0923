"""Incremental loads: merge landed documents into the stored raw tables.

Every merge is one aggregate keyed by the document id over the union of
stored and landed candidates. The winner per id is the ``max`` of an ordered
struct, which Spark folds map-side before the shuffle, so an id listed on
many pages costs one buffer row per task. Ranking rules:

* PRs and issues: newest payload ``updated_at`` (NULL lowest); on a tie a
  landed row beats a stored one; stored rows still tied give the greatest
  payload text.
* Reviews: a landed row replaces the stored one.
* Commits: a stored commit never changes; landed ones only fill gaps.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.config import DEFAULTS, Settings
from devpulse.operators.blocks import latest_per_key
from devpulse.plans import extract
from devpulse.sources import landed as L
from devpulse.sources.raw import Landed, Raw
from devpulse.sources.tables import Warehouse


def _candidates(stored: DataFrame, landed: DataFrame, cols: list[str]) -> DataFrame:
    """Both sides with their ``source`` and ``fresh``: 1 if landed now.

    A stored row that landed in an earlier run keeps ``landed`` as its source.
    """
    source = F.col("source") if "source" in stored.columns else F.lit("stored").alias("source")
    s = stored.select(*cols, source, F.lit(0).alias("fresh"))
    return s.unionByName(landed.select(*cols, F.lit("landed").alias("source"), F.lit(1).alias("fresh")))


def merge_newest(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """PR or issue merge: newest version per id by payload update time."""
    cands = _candidates(stored, landed, ["id", "payload", "_extracted_at"]).withColumn(
        "updated_at", F.get_json_object("payload", "$.updated_at").cast("timestamp")
    )
    return latest_per_key(
        cands, "id", ["updated_at", "fresh", "payload"], ["updated_at", "source", "payload", "_extracted_at"]
    )


def merge_reviews(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Review merge: a review fetched again replaces its stored copy."""
    cands = _candidates(stored, landed, ["id", "pr_number", "payload", "_extracted_at"])
    merged = latest_per_key(cands, "id", ["fresh", "payload"], ["pr_number", "source", "payload", "_extracted_at"])
    state = F.get_json_object("payload", "$.state").alias("review_state")
    return merged.select("id", "pr_number", state, "source", "payload", "_extracted_at")


def merge_commits(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Commit merge: append commits the stored table lacks; stored ones stay."""
    cands = _candidates(stored, landed, ["sha", "payload", "_extracted_at"])
    merged = latest_per_key(cands, "sha", [-F.col("fresh"), "payload"], ["source", "payload", "_extracted_at"])
    committed = F.get_json_object("payload", "$.commit.committer.date").cast("timestamp").alias("committed_at")
    return merged.select("sha", committed, "source", "payload", "_extracted_at")


def landed_pull_requests(landed: Landed, load_time: dt.datetime, settings: Settings = DEFAULTS):
    return extract.pull_request_rows(landed, settings.extraction_start, load_time)


def landed_issues(landed: Landed, load_time: dt.datetime, settings: Settings = DEFAULTS):
    return extract.issue_rows(landed, settings.extraction_start, load_time)


def landed_commits(landed: Landed, load_time: dt.datetime, settings: Settings = DEFAULTS):
    return extract.commit_rows(landed, settings.extraction_start, load_time)


def landed_reviews(landed: Landed, load_time: dt.datetime, settings: Settings = DEFAULTS):
    kept = L.prs_updated_since(landed.pr_pages, settings.extraction_start)
    return extract.review_rows(landed, kept, load_time)


def merge_table(name: str, stored: Raw, landed: Landed, settings: Settings = DEFAULTS) -> DataFrame:
    """Raw table ``name`` with the landed documents merged in, stamped with ``settings.as_of``."""
    rows, merge = {
        "pull_requests": (landed_pull_requests, merge_newest),
        "issues": (landed_issues, merge_newest),
        "reviews": (landed_reviews, merge_reviews),
        "commits": (landed_commits, merge_commits),
    }[name]
    return merge(stored.table(name), rows(landed, settings.as_of, settings))


def upsert_in_place(wh: Warehouse, seed: Raw, landed: Landed, tables: tuple[str, ...], settings: Settings = DEFAULTS) -> dict[str, DataFrame]:
    """Merge landed documents into raw tables of the warehouse and return these.

    A table that the warehouse lacks starts from ``seed``. All merges are defined before the
    first table is replaced. The tables keep the merges' bookkeeping (source, update time) beside
    the raw columns, and merging the same files again changes nothing.
    """
    stored = replace(seed, **{t: wh.table("raw", t, otherwise=seed.table(t)) for t in tables})
    merged = {t: merge_table(t, stored, landed, settings) for t in tables}
    return {t: wh.publish_table(merged[t], "raw", t) for t in tables}
