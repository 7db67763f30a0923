"""Landed API pages: list pages become documents, details are overlaid.

A landed page is one row holding a JSON array of documents. Pages are
expanded with ``posexplode`` on the executors, so paging, filtering and
overlaying the detail fields are ordinary narrow transformations and joins
rather than a loop of requests. A page counts only if its whole body is a
JSON array; other pages are reported for quarantine and never expanded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.functions import to_bigint, to_bool, to_instant, to_int
from devpulse.schemas import DETAIL_KEYS


def _elements(body: Column) -> Column:
    """The page's elements, or NULL unless the whole text is one JSON array.

    On its own, a parser takes an array followed by other text. So the page is parsed as the
    first of two elements: whatever follows its array breaks the pair or adds a third, and
    the second, a checksum of the page, can't be part of it.
    """
    mark = F.md5(body)
    pair = F.from_json(F.concat(F.lit("["), body, F.lit(',["'), mark, F.lit('"]]')), "array<array<string>>")
    whole = F.filter(F.array(pair), lambda p: (F.size(p) == 2) & (F.get(F.get(p, 1), 0) == mark))
    return F.get(F.get(whole, 0), 0)


def is_readable(body: Column | str = "body") -> Column:
    """True when the text parses as a JSON array (the same parse that expands it)."""
    b = F.col(body) if isinstance(body, str) else body
    return _elements(b).isNotNull()


def unreadable_pages(pages: DataFrame, *keys: str) -> DataFrame:
    """Pages whose body is not a JSON array (truncated, not an array, not JSON)."""
    return pages.filter(~is_readable("body")).select(*keys, "fetched_at", "body")


def page_elements(pages: DataFrame, *keys: str) -> DataFrame:
    """One row per element of each readable page: keys, 0-based position, element.

    ``element`` is the element's JSON text as re-serialized by the parser;
    compare it parsed, never as text. Repeats across pages stay.
    """
    # An unreadable page parses to NULL and expands to no rows, so each body
    # is parsed exactly once.
    arr = _elements(F.col("body"))
    return pages.select(
        *keys, "fetched_at", F.posexplode(arr).alias("position", "element")
    ).withColumn("position", F.col("position").cast("int"))


TOP_LEVEL = "map<string,string>"


def with_fields(elements: DataFrame, schema: str = TOP_LEVEL) -> DataFrame:
    """Elements plus ``m``: the element parsed once (top-level fields as text).

    The parse sits behind a generator, so filters on the parsed fields are
    not pushed below it with another copy of the parse.
    """
    return elements.select(
        "*", F.explode(F.array(F.from_json(F.col("element"), schema))).alias("m")
    )


def _m(key: str) -> Column:
    return F.col("m")[key]


def landed_pr_documents(pr_pages: DataFrame) -> DataFrame:
    """One row per listed PR document, keyed by page and position."""
    return with_fields(page_elements(pr_pages, "page_id")).select(
        "page_id",
        "position",
        to_bigint(_m("id")).alias("pr_id"),
        to_int(_m("number")).alias("pr_number"),
        to_instant(_m("updated_at")).alias("updated_at"),
        F.col("element").alias("document"),
    )


def updated_since(docs: DataFrame, since: dt.datetime) -> DataFrame:
    """Documents whose update time is present and at or after ``since``."""
    return docs.filter(F.col("updated_at").isNotNull() & (F.col("updated_at") >= F.lit(since)))


def prs_updated_since(pr_pages: DataFrame, since: dt.datetime) -> DataFrame:
    """Landed PR documents updated on or after the extraction start, any state."""
    docs = with_fields(page_elements(pr_pages, "page_id")).select(
        "page_id",
        "position",
        to_bigint(_m("id")).alias("pr_id"),
        to_int(_m("number")).alias("pr_number"),
        to_instant(_m("updated_at")).alias("updated_at"),
        _m("state").alias("state"),
        "element",
    )
    return updated_since(docs, since)


def issue_feed_without_prs(issue_pages: DataFrame) -> DataFrame:
    """Issue feed elements that have no ``pull_request`` key at all."""
    return (
        with_fields(page_elements(issue_pages, "page_id"))
        .filter(~F.array_contains(F.map_keys("m"), F.lit("pull_request")))
        .select(
            "page_id",
            "position",
            to_bigint(_m("id")).alias("issue_id"),
            to_int(_m("number")).alias("issue_number"),
            to_instant(_m("updated_at")).alias("updated_at"),
            _m("state").alias("state"),
            "element",
        )
    )


def latest_details(pr_details: DataFrame) -> DataFrame:
    """The newest detail document per PR number (a partial aggregate, skew-safe)."""
    return pr_details.groupBy("number").agg(
        F.max_by("body", "fetched_at").alias("detail")
    ).select(F.col("number").cast("int").alias("detail_number"), "detail")


def overlay_details(docs: DataFrame, details: DataFrame) -> DataFrame:
    """Join each document to its PR's latest detail and overlay the detail keys.

    A key present in the detail wins even when its value is null; an absent
    key, or a PR without a detail, keeps the document's own value. Adds
    ``payload``: the document with the overlay applied and every other key
    and nested value kept, and ``detail`` for typed access.
    """
    # Parsed before the join, so that the filter over a document's keys does not parse the
    # detail for every key, and only the overlaid fields travel.
    fields = F.map_filter(F.from_json("detail", "map<string,variant>"), lambda k, v: k.isin(*DETAIL_KEYS))
    latest = latest_details(details).withColumn("detail_fields", fields)
    joined = docs.join(latest, F.col("pr_number") == F.col("detail_number"), "left")
    doc_map = F.from_json(F.col("element"), "map<string,variant>")
    detail_map = F.coalesce(F.col("detail_fields"), F.create_map().cast("map<string,variant>"))
    kept = F.map_filter(doc_map, lambda k, v: ~F.array_contains(F.map_keys(detail_map), k))
    return joined.withColumn("payload", F.to_json(F.map_concat(kept, detail_map))).drop("detail_fields")


def overlaid_value(key: str) -> Column:
    """Text of ``key`` after the overlay: the detail's if it has the key.

    ``m`` and ``d`` are the document's and the detail's top-level fields.
    """
    in_detail = F.coalesce(F.array_contains(F.map_keys("d"), F.lit(key)), F.lit(False))
    return F.when(in_detail, F.col("d")[key]).otherwise(F.col("m")[key])


def pr_detail_overlay(pr_pages: DataFrame, pr_details: DataFrame) -> DataFrame:
    """Listed PR documents completed with size and activity fields from details."""
    docs = with_fields(page_elements(pr_pages, "page_id")).select(
        "page_id",
        "position",
        to_bigint(_m("id")).alias("pr_id"),
        to_int(_m("number")).alias("pr_number"),
        "m",
    )
    details = latest_details(pr_details).select(
        "detail_number", F.from_json("detail", TOP_LEVEL).alias("d")
    )
    j = docs.join(details, F.col("pr_number") == F.col("detail_number"), "left")
    return j.select(
        "page_id",
        "position",
        "pr_id",
        "pr_number",
        *[
            to_int(overlaid_value(k)).alias(k)
            for k in ("additions", "deletions", "changed_files", "commits", "comments", "review_comments")
        ],
        to_bool(overlaid_value("mergeable")).alias("mergeable"),
        overlaid_value("mergeable_state").alias("mergeable_state"),
    )


def review_elements(review_pages: DataFrame) -> DataFrame:
    """One row per review on every readable review page."""
    return page_elements(review_pages, "pr_number", "page").withColumn(
        "pr_number", F.col("pr_number").cast("int")
    )


def review_parent_attach(review_pages: DataFrame, kept_prs: DataFrame) -> DataFrame:
    """Reviews of extracted PRs only, every page of each, stamped with the PR number."""
    kept = kept_prs.select("pr_number").distinct()
    reviews = review_elements(review_pages).join(kept, "pr_number", "left_semi")
    fields = "struct<id:string,submitted_at:string,state:string,user:struct<id:string>>"
    return with_fields(reviews, fields).select(
        to_bigint("m.id").alias("review_id"),
        "pr_number",
        F.col("page").cast("int").alias("page"),
        "position",
        to_instant("m.submitted_at").alias("submitted_at"),
        to_bigint("m.user.id").alias("reviewer_id"),
        F.col("m.state").alias("review_state"),
        "element",
    )


def with_parent_key(element: Column | str, pr_number: Column | str) -> Column:
    """The review document with an integer ``pr_number`` key written into it."""
    e = F.col(element) if isinstance(element, str) else element
    n = F.col(pr_number) if isinstance(pr_number, str) else pr_number
    doc = F.map_filter(
        F.from_json(e, "map<string,variant>"), lambda k, v: k != F.lit("pr_number")
    )
    return F.to_json(F.map_concat(doc, F.create_map(F.lit("pr_number"), F.parse_json(n.cast("string")))))


def commit_elements(commit_pages: DataFrame, since: dt.datetime) -> DataFrame:
    """Listed commits committed on or after ``since``; repeats stay."""
    fields = "struct<sha:string,commit:struct<committer:struct<date:string>>>"
    docs = with_fields(page_elements(commit_pages, "page_id"), fields).select(
        "page_id",
        "position",
        F.col("m.sha").alias("sha"),
        to_instant("m.commit.committer.date").alias("committed_at"),
        "element",
    )
    return docs.filter(
        F.col("committed_at").isNotNull() & (F.col("committed_at") >= F.lit(since))
    )


def require_key(value: Column, what: str) -> Column:
    """``value``, or a run-stopping error when it is NULL."""
    return F.when(value.isNull(), F.raise_error(F.lit(f"landed document without {what}"))).otherwise(value)


def require_ids(body: Column) -> Column:
    """``body``, or a run-stopping error when a document on the page has no id."""
    lacking = F.exists(_elements(body), lambda e: e.isNotNull() & F.get_json_object(e, "$.id").isNull())
    return F.when(lacking, F.raise_error(F.lit("landed document without id"))).otherwise(body)
