"""Helpers shared by the operators: words, hashes, Arrow batches and links."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Documents that one Arrow batch holds, so that batches of long texts stay small.
BATCH_ROWS = 1000
#: Results of tasks that one task adds up.
ADDED_AT_ONCE = 32


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str) -> DataFrame:
    """``df`` with every Arrow batch replaced by what ``fn`` makes of it (None: nothing)."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and (out := fn(batch)) is not None and out.num_rows:
                yield out

    return df.mapInArrow(run, schema)


def sum_over_tasks(
    df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray], add: np.ufunc = np.add, kind: type = np.float64
) -> np.ndarray:
    """Sum of the arrays of type ``kind`` that ``fn`` makes of each partition, added up in a tree of tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch([pa.array([fn(batches).tobytes()], pa.binary())], ["sums"])

    def merge(t: pa.Table) -> pa.Table:
        total = reduce(add, (np.frombuffer(x.as_py(), kind) for x in t.column("sums")))
        return pa.table({"part": t.column("part")[:1], "sums": pa.array([total.tobytes()], pa.binary())})

    parts = df.rdd.getNumPartitions()
    rows = df.mapInArrow(run, "sums binary").withColumn("part", F.spark_partition_id())
    while parts > 1:
        parts = -(-parts // ADDED_AT_ONCE)
        rows = rows.withColumn("part", F.pmod("part", F.lit(parts))).groupBy("part").applyInArrow(merge, "part int, sums binary")
    total = rows.first()
    return np.frombuffer(total.sums, kind) if total else fn(iter(()))  # a table without rows may have no partition


class Sieve:
    """Lets through every key that it was made of, and few others.

    It never takes more than ``MOST_BITS``; the more keys it has, the more others pass.
    """

    MOST_BITS = 1 << 25

    def __init__(self, keys: DataFrame) -> None:
        """``keys`` has one column of 64-bit integers."""
        self.size = size = min(self.MOST_BITS, 1 << max(10, (16 * keys.count()).bit_length()))

        def mark(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            marked = np.zeros(size, bool)
            for batch in batches:
                for slots in self._slots(np.asarray(batch.column(0))):
                    marked[slots] = True
            return np.packbits(marked)

        self.bits = sum_over_tasks(keys, mark, np.bitwise_or, np.uint8)

    def _slots(self, keys: np.ndarray) -> list[np.ndarray]:
        return [(mix(keys.view(np.uint64), seed) % np.uint64(self.size)).astype(np.int64) for seed in (201, 202)]

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Which of the keys it lets through."""
        a, b = (self.bits[s >> 3] >> (7 - (s & 7)) & 1 for s in self._slots(keys))
        return (a & b).astype(bool)


def utf8(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` and the text as UTF-8 bytes, a null text as none."""
    return docs.select(*keep, F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))


def words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased."""
    return text.lower().split()


def hashes(items: list[bytes]) -> np.ndarray:
    """64-bit hash of each item."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64, len(items))


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values; each seed gives an independent scrambling."""
    x = x + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Those of the links a-b that connect what all of them connect, without any that closes a circle."""
    root: dict[int, int] = {}

    def top(i: int) -> int:
        while root.get(i, i) != i:
            root[i] = i = root.get(root[i], root[i])
        return i

    keep = []
    for n, (i, j) in enumerate(zip(a.tolist(), b.tolist(), strict=True)):
        x, y = top(i), top(j)
        if x != y:
            root[max(x, y)] = min(x, y)
            keep.append(n)
    return a[keep], b[keep]
