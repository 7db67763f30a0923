"""Pack documents into training sequences by power-of-two decomposition.

The length of a document is written as a sum of powers of two, the longest
sequence first, and the document is cut into pieces of these lengths. Each piece
is a sequence of its own, so none holds parts of two documents and none needs
padding. Equal lengths form a bucket, from which batches are drawn.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.llm.text import map_batches
from devpulse.llm.tokens import encoder


def piece_lengths(n: int, longest: int) -> list[int]:
    """``n`` as a falling sum of powers of two up to ``longest``."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(docs: DataFrame, tokenizer: str, end_id: int, longest: int = 2048) -> DataFrame:
    """One row for each piece of each document.

    ``docs`` has ``doc_id`` and ``text``; a null text counts as empty and gives
    one piece with ``end_id`` alone, and rows that repeat an id are packed each. ``tokenizer`` is
    the path of a vocabulary file that every worker can read; ``longest`` is a
    power of two. Returns ``doc_id``, ``start`` (the document's ids before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (always 0). The ids of sequences of one
    length lie in one range, so a bucket is read by a range of ``sequence_id``.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    end = np.array([end_id], "<u4").tobytes()

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, starts, lengths, pieces, totals = [], [], [], [], []
        texts = encoder(tokenizer).encode(batch.column("text"))
        for doc, found in zip(batch.column("doc_id").to_pylist(), texts, strict=True):
            tokens = found + end
            at = 0
            for n in piece_lengths(len(tokens) // 4, longest):
                ids.append(doc)
                starts.append(at)
                lengths.append(n)
                pieces.append(tokens[4 * at : 4 * (at + n)])
                totals.append(len(tokens) // 4)
                at += n
        longs = [pa.array(x, pa.int64()) for x in (ids, starts, lengths, totals)]
        return pa.record_batch([*longs, pa.array(pieces, pa.binary())], ["doc_id", "start", "length", "doc_tokens", "ids"])

    pieces = map_batches(docs.select("doc_id", "text"), run, "doc_id long, start long, length long, doc_tokens long, ids binary")
    bucket = F.log2("length").cast("long")
    return pieces.select(
        "doc_id", "start", "length", "ids", "doc_tokens",
        (F.shiftleft(bucket, 58) + F.monotonically_increasing_id()).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
