"""Schema drift: payload fields seen in the raw tables versus those declared.

Each payload is walked once, objects and arrays to any depth, and only the
distinct field paths of a batch leave the task, with the documents that hold
them. The fields of an array's elements have paths like ``labels[].name``.
Reported: ``added`` (seen, not declared), ``missing`` (declared, never seen) and
``retyped`` (seen with a kind the declaration does not allow). JSON nulls are
compatible with every kind. Payloads that are null or not JSON have no fields.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from devpulse import schemas

SCHEMAS = {
    "pull_requests": schemas.PULL_REQUEST,
    "reviews": schemas.REVIEW,
    "issues": schemas.ISSUE,
    "commits": schemas.COMMIT,
}

# The schemas declare leaves as text, to be cast later; these hold numbers and booleans in JSON.
NUMBERS = {
    "id", "number", "pr_number", "commits", "additions", "deletions", "changed_files", "comments",
    "review_comments", *schemas.REACTIONS.names,
}
BOOLEANS = {"draft", "mergeable"}

KINDS = {dict: "OBJECT", list: "ARRAY", str: "STRING", bool: "BOOLEAN", int: "BIGINT", float: "DOUBLE"}


def declared_fields(schema: T.StructType, prefix: str = "") -> dict[str, str]:
    """JSON kind of every declared field path."""
    out = {}
    for f in schema.fields:
        path, inner = prefix + f.name, f.dataType
        if isinstance(inner, T.ArrayType):
            out[path] = "ARRAY"
            path, inner = path + "[]", inner.elementType
        elif isinstance(inner, T.StructType):
            out[path] = "OBJECT"
        else:
            out[path] = "BIGINT" if f.name in NUMBERS else "BOOLEAN" if f.name in BOOLEANS else "STRING"
        if isinstance(inner, T.StructType):
            out |= declared_fields(inner, path + ".")
    return out


def fields_of(payload: str | None) -> dict[str, set[str]]:
    """Kinds of every field path of one document, nulls aside."""
    try:
        left = [("", json.loads(payload or "null"))]
    except ValueError:
        return {}
    found: dict[str, set[str]] = defaultdict(set)
    while left:
        path, value = left.pop()
        nested = isinstance(value, (dict, list))
        if path and not (nested and path.endswith("[]")):
            found[path] |= {KINDS[type(value)]} if value is not None else set()
        if isinstance(value, dict):
            left += [(f"{path}.{k}" if path else k, x) for k, x in value.items()]
        elif isinstance(value, list):
            left += [(path + "[]", x) for x in value]
    return found


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        documents, kinds = Counter(), defaultdict(set)
        for payload in batch.column("payload").to_pylist():
            for path, seen in fields_of(payload).items():
                documents[path] += 1
                kinds[path] |= seen
        # The count stands on one row of a path, so that sums stay right.
        rows = [
            (path, kind, 0 if i else n)
            for path, n in documents.items()
            for i, kind in enumerate(sorted(kinds[path]) or [None])
        ]
        path, kind, n = zip(*rows) if rows else ((), (), ())
        yield pa.record_batch(
            [pa.array(path, pa.string()), pa.array(kind, pa.string()), pa.array(n, pa.int64())],
            ["path", "kind", "documents"],
        )


def observed_fields(raw: DataFrame, table: str) -> DataFrame:
    """Per field path: documents having it and the JSON kinds seen (nulls aside)."""
    found = raw.select("payload").mapInArrow(_count_fields, "path string, kind string, documents bigint")
    return found.groupBy("path").agg(
        F.sum("documents").alias("documents"), F.array_sort(F.collect_set("kind")).alias("observed_kinds")
    ).select(F.lit(table).alias("table_name"), "*")


def schema_drift_report(spark: SparkSession, raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Added, missing and retyped payload fields per raw table."""
    observed = reduce(
        DataFrame.unionByName,
        [observed_fields(df, name) for name, df in raw_tables.items()],
    )
    declared = spark.createDataFrame(
        [(t, p, k) for t in raw_tables for p, k in declared_fields(SCHEMAS[t]).items()],
        "table_name string, path string, declared_kind string",
    )
    j = observed.join(declared, ["table_name", "path"], "full_outer")
    kinds = F.col("observed_kinds")
    status = (
        F.when(F.col("declared_kind").isNull(), F.lit("added"))
        .when(F.col("documents").isNull(), F.lit("missing"))
        .when(
            F.size(F.array_except(kinds, F.array(F.col("declared_kind")))) > 0, F.lit("retyped")
        )
    )
    return (
        j.select(
            "table_name",
            F.col("path").alias("field"),
            status.alias("status"),
            "declared_kind",
            F.coalesce(kinds, F.array().cast("array<string>")).alias("observed_kinds"),
            F.coalesce(F.col("documents"), F.lit(0)).cast("bigint").alias("documents"),
        )
        .filter(F.col("status").isNotNull())
        .orderBy("table_name", "status", "field")
    )
