"""Token files: documents as frequency-ranked ids in a byte-aligned code.

Ids are replaced by their rank among all ids of the corpus, so frequent ones
are small. A rank takes one to four bytes. The lengths stand apart from the
ranks, two bits each, in control bytes, and a reader turns four lengths at a
time into positions by a table lookup. The files are Parquet, written by Spark:
``documents`` in ascending order of ``doc_id`` and ``vocabulary`` with the id of
each rank.

Ranks are known only after all texts are encoded. Until then the ids of many documents
lie together, compressed, in the session's checkpoint folder. They are turned into the
final code before documents are sorted, so the sort moves no more than the files will hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devpulse.llm.text import map_batches
from devpulse.llm.tokens import encoder

#: The four lengths that each control byte holds, the first in its lowest bits.
LENGTHS = np.stack([(np.arange(256) >> shift & 3) + 1 for shift in (0, 2, 4, 6)], axis=1)
PLACES = np.arange(4)


def encode_documents(ranks: np.ndarray, sizes: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """Control bytes and data bytes of each document's ranks; ``ranks`` holds them one after the other, ``sizes`` of each."""
    groups = -(-sizes // 4)
    group_ends, ends = np.cumsum(groups), np.cumsum(sizes)
    lengths = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(4 * int(groups.sum()), np.uint8)
    codes[np.arange(len(ranks)) + np.repeat(4 * (group_ends - groups) - (ends - sizes), sizes)] = lengths - 1
    codes = codes.reshape(-1, 4)
    control = (codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6).tobytes()
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[PLACES < lengths[:, None]].tobytes()
    data_ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])[np.concatenate([[0], ends])].tolist()
    cuts = [0, *group_ends.tolist()]
    return [control[a:b] for a, b in pairwise(cuts)], [data[a:b] for a, b in pairwise(data_ends)]


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    (control,), (data,) = encode_documents(ranks, np.array([len(ranks)]))
    return control, data


def decode_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers of :func:`encode_ranks`."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    out = np.zeros((n, 4), np.uint8)
    out[PLACES < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").ravel()


def _planes(ids: bytes) -> bytes:
    """First all lowest bytes, then all second ones and so on, which compresses better."""
    return np.frombuffer(ids, np.uint8).reshape(-1, 4).T.tobytes()


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text, append ``end_id`` to it and write the files to the new folder ``path``.

    ``docs`` has ``doc_id`` and ``text``; a null text counts as empty and rows
    that repeat an id are written each, side by side. ``tokenizer`` is the path of a
    vocabulary file that every worker can read.
    """
    spark = docs.sparkSession
    end = np.array([end_id], "<u4").tobytes()

    def ids(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [x + end for x in encoder(tokenizer).encode(batch.column("text"))]
        all_ids = b"".join(texts)
        sizes = pa.array([[len(x) // 4 for x in texts]], pa.list_(pa.int32()))
        return pa.record_batch(
            [pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())), sizes, pa.array([pa.compress(_planes(all_ids), "zstd", asbytes=True)], pa.binary())],
            ["doc_ids", "sizes", "ids"],
        )

    tokens = map_batches(docs.select("doc_id", "text"), ids, "doc_ids array<long>, sizes array<int>, ids binary").checkpoint()

    def read(batch: pa.RecordBatch) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
        for doc_ids, sizes, packed in zip(*(batch.column(c).to_pylist() for c in ("doc_ids", "sizes", "ids")), strict=True):
            n = np.array(sizes, np.int64)
            yield doc_ids, n, np.frombuffer(pa.decompress(packed, 4 * int(n.sum()), "zstd", asbytes=True), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for _, _, found in (x for batch in batches for x in read(batch)):
            new = np.bincount(found, minlength=len(counts))
            new[: len(counts)] += counts
            counts = new
        seen = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(seen), pa.array(counts[seen])], ["id", "n"])

    # At most as many rows as the vocabulary has ids.
    counted = tokens.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    by_rank = sorted(counted.collect(), key=lambda r: (-r.n, r.id))
    vocabulary = [(rank, r.id) for rank, r in enumerate(by_rank)]
    spark.createDataFrame(vocabulary, "rank long, id long").coalesce(1).write.parquet(f"{path}/vocabulary")
    rank_of = np.zeros(max((i for _, i in vocabulary), default=0) + 1, np.uint32)
    rank_of[[i for _, i in vocabulary]] = [r for r, _ in vocabulary]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, sizes, found in (x for batch in batches for x in read(batch)):
            coded = encode_documents(rank_of[found], sizes)
            columns = [pa.array(doc_ids, pa.int64()), pa.array(sizes), *(pa.array(x, pa.binary()) for x in coded)]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "control", "data"])

    coded = tokens.mapInArrow(encode, "doc_id long, n_tokens long, control binary, data binary")
    ordered = coded.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "control", "data")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            ends = before + np.cumsum(np.asarray(batch.column("n_tokens")))
            yield batch.append_column("start_in_part", pa.array(ends - np.asarray(batch.column("n_tokens"))))
            before = int(ends[-1]) if len(ends) else before

    schema = "doc_id long, n_tokens long, control binary, data binary, start_in_part long"
    ordered.mapInArrow(number, schema).withColumn("part", F.spark_partition_id()).write.parquet(f"{path}/documents")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files in ``path``.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (little-endian unsigned 32-bit integers).
    """
    vocabulary = spark.read.parquet(f"{path}/vocabulary").orderBy("rank").collect()
    id_of = np.array([r.id for r in vocabulary], "<u4")

    def decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = zip(*(batch.column(x).to_pylist() for x in ("control", "data", "n_tokens")), strict=True)
        ids = pa.array([id_of[decode_ranks(*x)].tobytes() for x in rows], pa.binary())
        names = ["doc_id", "part", "start_in_part", "n_tokens"]
        return pa.record_batch([*map(batch.column, names), ids], [*names, "ids"])

    files = spark.read.parquet(f"{path}/documents")
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")  # one row for each file
    read = map_batches(files, decode, "doc_id long, part int, start_in_part long, n_tokens long, ids binary")
    starts = F.broadcast(sizes.select("part", before.alias("before")))  # two numbers for each file
    return read.join(starts, "part").select(
        "doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids"
    )
