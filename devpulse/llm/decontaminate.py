"""Find benchmark passages in documents by a prefix-filtered containment join.

Every run of ``width`` consecutive words of an item is a window, and a document
is contaminated where it holds a whole window. A window's words are ordered by
how rare they are in the documents. As all of them must occur, the rarest one is
a necessary prefix: only documents that hold it, at a place that leaves room for
the window around it, are compared word by word.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.llm.text import map_batches, utf8

#: Windows that one pass over the documents looks for; more take further passes.
BLOCK_WINDOWS = 200_000
#: A-Z lower-cased; ASCII characters other than letters and digits separate words.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """Lower-cased words of letters, digits and characters beyond ASCII."""
    return text.translate(FOLD).split()


def item_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Distinct ``window`` and ``item_id``; an item of fewer words is one window."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, windows = [], []
        for item, text in zip(batch.column("item_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            w = plain_words(text)
            found = {b" ".join(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else ()
            windows.extend(found)
            ids.extend([item] * len(found))
        return pa.record_batch([pa.array(windows, pa.binary()), pa.array(ids, pa.int64())], ["window", "item_id"])

    return map_batches(utf8(benchmark, "item_id"), run, "window binary, item_id long").distinct()


def _word_counts(docs: DataFrame, vocabulary) -> dict[bytes, int]:
    """How often each word of the broadcast vocabulary occurs in the documents."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        known, counts = vocabulary.value, Counter()
        for text in batch.column("text").to_pylist():
            counts.update(filter(known.__contains__, plain_words(text)))
        return pa.record_batch([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    rows = map_batches(utf8(docs), run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r.word): r.n for r in rows.toLocalIterator()}


def _hits(docs: DataFrame, index) -> DataFrame:
    """Per document: its words, the runs of words inside windows, and the items they belong to."""

    def search(w: list[bytes], anchors: dict, windows: dict) -> tuple[list[tuple[int, int]], set[int]]:
        runs, items = [], set()
        for at in [i for i, x in enumerate(w) if x in anchors]:
            for before, length in anchors[w[at]]:
                start = at - before
                if 0 <= start <= len(w) - length and (found := windows.get(b" ".join(w[start : start + length]))):
                    runs.append((start, start + length))
                    items.update(found)
        return _merged(runs), items

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        anchors, windows = index.value
        sizes, runs, items = [], [], []
        for text in batch.column("text").to_pylist():
            w = plain_words(text)
            r, i = search(w, anchors, windows)
            sizes.append(len(w))
            runs.append([{"start": a, "end": b} for a, b in r])
            items.append(list(i))
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.record_batch(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(runs, pa.list_(span)), pa.array(items, pa.list_(pa.int64()))],
            ["doc_id", "n_words", "runs", "items"],
        )

    schema = "doc_id long, n_words long, runs array<struct<start:long,end:long>>, items array<long>"
    return map_batches(utf8(docs, "doc_id"), run, schema)


def _merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(runs):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Where documents repeat benchmark items.

    Returns for every ``doc_id`` of ``docs``: ``n_words``, ``runs`` (start and
    end of stretches of words inside windows; stretches of separate passes may
    overlap) and ``items`` (ids of the items whose windows occur). Texts that are null, empty
    or without words have no hits. Rows that repeat a ``doc_id`` are taken as
    one document, of the most words among them. Items without id or words are
    left out.
    """
    spark = docs.sparkSession
    windows = (
        item_windows(benchmark.filter("item_id is not null"), width)
        .groupBy("window").agg(F.collect_set("item_id").alias("items"))
        .checkpoint()
    )
    passes = max(1, -(-windows.count() // BLOCK_WINDOWS))
    found = []
    for k in range(passes):
        part = windows.filter(F.pmod(F.xxhash64("window"), F.lit(passes)) == k)
        known = {bytes(r.window): tuple(r.items) for r in part.toLocalIterator()}
        counts = _word_counts(docs, spark.sparkContext.broadcast({w for x in known for w in x.split()}))
        anchors = defaultdict(set)
        for x in known:
            w = x.split()
            rarest = min(range(len(w)), key=lambda i: (counts.get(w[i], 0), w[i], i))
            if counts.get(w[rarest]):
                anchors[w[rarest]].add((rarest, len(w)))
        found.append(_hits(docs, spark.sparkContext.broadcast((dict(anchors), known))))
    hits = found[0]
    for more in found[1:]:
        hits = hits.unionByName(more)
    return hits.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.flatten(F.collect_list("runs")).alias("runs"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
    )


def hit_words(runs: Column) -> Column:
    """Number of distinct words inside runs."""
    covered = F.transform(runs, lambda r: F.sequence(r["start"], r["end"] - 1))
    return F.size(F.array_distinct(F.flatten(covered))).cast("long")
