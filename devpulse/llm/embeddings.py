"""Near-duplicate embeddings by a pigeonhole join over subspaces.

For unit vectors a cosine of at least t means a squared distance of at most
2 - 2t. Vectors are rotated at random and cut into blocks of coordinates, and
each block gets its share of that distance. Two similar vectors keep within the
share in at least one block. There a range join finds them: cells as wide as the
share's root cover the block's first two coordinates, and only neighbouring cells
meet. A pair is verified by its exact cosine in the first block that finds it,
so no pair leaves its task and none counts twice.

Equal vectors are one row with a weight. A cell that holds many vectors is split.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.llm.text import map_batches, spanning_links
from devpulse.operators.components import connected_components

BLOCKS = 4
#: Vectors that a cell stores in one task; the cell's queries come to each of its tasks.
STORED = 4000
#: Queries compared at once.
QUERIES = 500
#: Neighbours that a vector visits; the other half of them visits it.
VISITS = [(0, 0), (0, 1), (1, -1), (1, 0), (1, 1)]
CELL = ["size", "label", "block", "x", "y"]


@lru_cache(maxsize=8)
def _rotation(size: int) -> np.ndarray:
    """A random rotation, the same for all vectors of a size."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def _rotated(vectors: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Rotated unit vectors, and the coordinates of each block."""
    size = vectors.shape[1]
    edges = np.linspace(0, size, min(BLOCKS, size) + 1).astype(int)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit @ _rotation(size), [slice(a, b) for a, b in zip(edges, edges[1:], strict=False)]


def _share(block: slice, size: int, cosine: float) -> float:
    """The block's part of the greatest squared distance, with room for rounding."""
    return (2 - 2 * cosine) * (block.stop - block.start) / size + 1e-9


def _cells(vectors: DataFrame, cosine: float) -> DataFrame:
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        raw = batch.column("embedding").to_pylist()
        sizes = np.array([len(x) for x in raw])
        rows, columns = [], []
        for size in np.unique(sizes).tolist():
            at = np.flatnonzero(sizes == size)
            turned, blocks = _rotated(np.array([raw[i] for i in at], np.float64))
            for k, block in enumerate(blocks):
                part = turned[:, block]
                x, y = np.floor(np.c_[part, np.zeros(len(part))][:, :2] / _share(block, size, cosine) ** 0.5).astype(np.int32).T
                for dx, dy in VISITS:
                    rows.append(at)
                    columns.append(np.c_[np.full(len(at), size), np.full(len(at), k), x + dx, y + dy, np.full(len(at), dx == dy == 0)])
        take, c = pa.array(np.concatenate(rows)), np.concatenate(columns).astype(np.int32)
        found = [batch.column(n).take(take) for n in ("label", "id", "weight", "embedding")]
        cells = [pa.array(c[:, i]) for i in range(4)]
        return pa.record_batch([*found, *cells, pa.array(c[:, 4] == 1)], ["label", "id", "weight", "embedding", "size", "block", "x", "y", "home"])

    schema = "label long, id long, weight long, embedding array<double>, size int, block int, x int, y int, home boolean"
    return map_batches(vectors, run, schema)


def _compare(cell: pa.Table, cosine: float) -> pa.Table:
    """Links of one cell: per vector the weight of those it links with, and links that connect them."""
    ids, weight = np.asarray(cell.column("id")), np.asarray(cell.column("weight"))
    stored, home, k = np.asarray(cell.column("stored")), np.asarray(cell.column("home")), cell.column("block")[0].as_py()
    vectors = np.array(cell.column("embedding").to_pylist(), np.float64)
    turned, blocks = _rotated(vectors)
    shares = np.array([_share(b, vectors.shape[1], cosine) for b in blocks])
    norms = np.linalg.norm(vectors, axis=1)
    store, part = np.flatnonzero(stored), turned[:, blocks[k]]
    squares = np.einsum("ij,ij->i", part, part)
    count, a, b = np.zeros(len(ids), np.int64), [], []
    for i in range(0, len(ids) if len(store) else 0, QUERIES):
        ask = np.arange(i, min(i + QUERIES, len(ids)))
        near = squares[ask][:, None] + squares[store] - 2 * part[ask] @ part[store].T <= shares[k] + 1e-9
        q, s = np.nonzero(near)
        q, s = ask[q], store[s]
        once = ~home[q] | (ids[q] < ids[s])  # two vectors at home in the cell meet in both orders
        q, s = q[once], s[once]
        found = np.stack([np.square(turned[q, x] - turned[s, x]).sum(axis=1) for x in blocks], axis=1) <= shares
        alike = np.einsum("ij,ij->i", vectors[q], vectors[s]) / (norms[q] * norms[s]) >= cosine
        first = alike & (found.argmax(axis=1) == k) & found[:, k]
        q, s = q[first], s[first]
        np.add.at(count, q, weight[s])
        np.add.at(count, s, weight[q])
        x, y = spanning_links(ids[q], ids[s])
        a.append(x)
        b.append(y)
    linked = np.flatnonzero(count)
    a, b = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (a, b))
    none = [None]
    return pa.table({
        "id": pa.array(ids[linked].tolist() + none * len(a), pa.int64()), "n": pa.array(count[linked].tolist() + none * len(a), pa.int64()),
        "a": pa.array(none * len(linked) + a.tolist(), pa.int64()), "b": pa.array(none * len(linked) + b.tolist(), pa.int64()),
    })


def similar_vectors(embeddings: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Count links between vectors of one label and group what they connect.

    ``embeddings`` has ``vec_id``, ``embedding`` (array of numbers) and an
    integer ``label``. Returns per row ``vec_id``, ``n_links`` (other vectors
    with at least that cosine) and ``component_id``, the least id reachable by
    links. Vectors that are null, empty or zero, that hold nulls or numbers that
    aren't finite, or that have no label link with nothing; neither do vectors of
    different sizes. Rows that repeat a ``vec_id`` count as separate vectors.
    """
    rows = embeddings.select("vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    valid = rows.filter("label is not null and size(embedding) > 0").filter(~odd & F.exists("embedding", lambda x: x != 0))
    classes = valid.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("weight")).checkpoint()
    cells = _cells(classes, cosine)
    tasks = cells.filter("home").groupBy(*CELL).agg(F.ceil(F.count(F.lit(1)) / STORED).cast("int").alias("tasks"))
    dealt = cells.join(tasks, CELL).withColumn("task", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)))
    dealt = dealt.withColumn("stored", F.col("home") & (F.pmod(F.xxhash64("id"), "tasks") == F.col("task")))
    found = dealt.groupBy(*CELL, "task").applyInArrow(lambda t: _compare(t, cosine), "id long, n long, a long, b long").checkpoint()
    counts = found.filter("id is not null").groupBy("id").agg(F.sum("n").alias("n"))
    labels = connected_components(found.filter("a is not null").select("a", "b")).withColumnRenamed("node", "id")
    known = classes.join(counts, "id", "left").join(labels.withColumnRenamed("label", "top"), "id", "left").select(
        "label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("top", "id").alias("component_id")
    )
    return rows.join(known, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
