"""How text filters interact: what each removes in every order, and what only it would remove.

Filters overlap, so what one removes depends on those before it. Every text is put
through all five once, and its five results are a cell of a table with two entries
along each of five axes. All questions are sums over that table: along each axis take
those that pass, those that fail, or both. So one pass over the texts answers
them for all 120 orders.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.llm.text import map_batches, utf8

#: Few words, few different words, many capitals, signs of markup, and a copy of a text with a smaller id.
FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 200, 50, 2
CAPITALS, SIGNS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
#: Continuation bytes of UTF-8, which begin no character.
INNER = bytes(range(0x80, 0xC0))
#: Which results count along an axis.
PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def failures(text: bytes) -> int:
    """Filters that a text fails by itself, as bits: A is 1, B is 2, C is 4, D is 8."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return (
        (len(words) < LEAST_WORDS)
        | (100 * len(set(words)) < LEAST_DISTINCT * len(words)) << 1
        | (100 * capitals > MOST_CAPITALS * len(text.translate(None, INNER))) << 2
        | (len(text.translate(None, SIGNS)) < len(text)) << 3
    )


@lru_cache(maxsize=1)
def _steps() -> tuple[list[tuple[str, int]], np.ndarray]:
    """Every order with its steps, and for each the choices along the five axes.

    The choices are those of texts that are kept, removed, fail here at all, and fail nothing else.
    """
    steps, chosen = [], []
    for order in permutations(range(len(FILTERS))):
        for k, here in enumerate(order):
            before, own = set(order[:k]), range(len(FILTERS))
            steps.append(("".join(FILTERS[i] for i in order), k + 1))
            chosen.append([
                [PASS if i in before or i == here else ALL for i in own],
                [PASS if i in before else FAIL if i == here else ALL for i in own],
                [FAIL if i == here else ALL for i in own],
                [FAIL if i == here else PASS for i in own],
            ])
    return steps, np.array(chosen, np.int64)


def _audit_part(cells: pa.Table) -> pa.Table:
    """All steps of one part, from its at most 32 cells."""
    steps, chosen = _steps()
    table = np.zeros((3, 2 ** len(FILTERS)), np.int64)
    for i, column in enumerate(("n", "good", "toxic")):
        table[i, np.asarray(cells.column("failed"))] = np.asarray(cells.column(column))
    table = table.reshape(3, *[2] * len(FILTERS))  # the last axis is the lowest bit
    e, d, c, b, a = (chosen[:, :, i] for i in reversed(range(len(FILTERS))))
    found = np.einsum("kedcba,sqe,sqd,sqc,sqb,sqa->qks", table, e, d, c, b, a, optimize=True)
    (kept, _, _), (removed, good, toxic), (failing, _, _), (alone, _, _) = found
    here = np.array([FILTERS.index(order[k - 1]) for order, k in steps])
    shapley = np.bincount(here, removed, len(FILTERS)).astype(np.int64)[here]
    numbers = (kept, removed, failing - removed, alone, good, toxic, shapley)
    return pa.table({
        "part": pa.array([cells.column("part")[0].as_py()] * len(steps)),
        "filter_order": pa.array([order for order, _ in steps]), "step": pa.array([k for _, k in steps], pa.int32()),
        **{name: pa.array(x, pa.int64()) for name, x in zip(MEASURES, numbers, strict=True)},
    })


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """What each filter removes at every step of every order, for each value of ``part``.

    ``docs`` has ``doc_id``, ``text`` and the column named by ``part``; ``labels``
    has ``doc_id``, ``quality`` and ``toxic`` (1 if so). Returns ``part``, ``filter_order``,
    ``step`` and counts of documents: ``kept`` after the step, ``removed`` by it,
    ``redundant`` (fails the step's filter but went earlier), ``unique_fails`` (fails that filter
    only), ``good_lost`` and ``toxic_lost`` (removed here and so labelled) and ``shapley``
    (removed by that filter, summed over all orders: divided by their number, its fair share).

    A null text is empty, and a null part is the empty string. A document is a copy if a smaller
    id has the same text, so rows that repeat id and text, or have no id, are none. An id with
    several labels counts as good, or toxic, if any of them says so.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text").to_pylist()
        digests = pa.array([hashlib.sha256(x).digest() for x in texts], pa.binary())
        return pa.record_batch([batch.column("doc_id"), batch.column("part"), digests, pa.array(map(failures, texts), pa.int32())], ["doc_id", "part", "digest", "failed"])

    parts = docs.select("doc_id", "text", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"))
    rows = map_batches(utf8(parts, "doc_id", "part"), run, "doc_id long, part string, digest binary, failed int").checkpoint()
    known = labels.filter("doc_id is not null").groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"), F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic")
    )
    first = rows.filter("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("copy", F.lit(0))
    # Both joins go by id, so many copies of one text don't meet in one task.
    judged = rows.filter("doc_id is not null").join(first, ["doc_id", "digest"], "left").join(known, "doc_id", "left").select(
        "part", (F.col("failed") + F.coalesce("copy", F.lit(16))).alias("failed"), "good", "toxic"
    )
    nameless = rows.filter("doc_id is null").select("part", "failed", F.lit(False).alias("good"), F.lit(False).alias("toxic"))
    cells = judged.unionByName(nameless).groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    counts = ", ".join(f"{name} long" for name in MEASURES)
    return cells.groupBy("part").applyInArrow(_audit_part, f"part string, filter_order string, step int, {counts}")
