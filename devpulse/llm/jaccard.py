"""Exact set-similarity join of documents on word shingles with a token-group matrix.

Documents with equal shingle sets form one class, known by a checksum of the set. Similar
classes are partitioned into groups such that no link leaves its
group. A group is cut into blocks of bounded size; each block stores the union
of its members' shingles, and a document opens a block only if its overlap with
that union could still reach the threshold. Members of opened blocks are
compared exactly, by products of 0/1 matrices.

Groups come from the pigeonhole principle. Two sets of similarity t differ in
at most D = (1-t)/(1+t) * (|x|+|y|) shingles. So if shingles are dealt by hash into
parts and a set has more than D parts that aren't empty, a similar set agrees
with it on at least one of these. Equal parts chain documents into groups.
Shingles of passages that many documents share are left out of the parts, as
long as enough others remain; which ones these are changes the groups, never the links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.llm.text import Sieve, hashes, map_batches, mix, spanning_links, sum_over_tasks, utf8, words
from devpulse.operators.components import connected_components

#: Sizes of one class grow by this factor; a class shares the number of parts.
CLASS_GROWTH = 1.5
#: Counters of shingles, and by how many standard deviations a counter of common ones exceeds the average.
SLOTS, COMMON = 1 << 19, 8
#: Shingles that a block of a group holds on average.
BLOCK_SHINGLES = 1_000_000
#: Of so many blocks, one member each is compared with every block of the group.
SHARED_BLOCKS = 8
#: Shingles of one slice of the 0/1 matrix.
SLICE = 4096
#: Bytes of a class's checksum that name it among the parts. Two classes may share a name; then they also share a group.
NODE_BYTES = 5


def shingles(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct hashes of ``width`` consecutive words; fewer words count as one shingle."""
    found = words(text)
    if not found:
        return np.empty(0, np.uint64)
    if len(found) < width:
        return hashes([b" ".join(found)])
    w = hashes(found)
    h = np.zeros(len(w) - width + 1, np.uint64)
    for i in range(width):
        h = mix(h ^ w[i : len(w) - width + 1 + i], i)
    return np.unique(h)


@lru_cache(maxsize=None)
def _class(size: int, percent: int) -> tuple[int, int, int]:
    """Number of a size class, by how many shingles similar sets in it may differ, and its number of parts."""
    k, low, top = 0, 1, 1
    while top < size:
        k, low, top = k + 1, top + 1, max(top + 1, int(top * CLASS_GROWTH))
    differ = (100 - percent) * 2 * top // (100 + percent)
    least = low * percent / 100  # sets of the class below take part if they may be similar
    parts = differ + 1
    while parts < 4 * top and parts * (1 - math.exp(-least / parts)) < 1.1 * (differ + 1) + 1:
        parts += 1 + parts // 50
    return k, differ, parts


def part_keys(found: np.ndarray, common: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Keys of the parts of a set, and how many of these any other set of that similarity has at least.

    A set also gets the keys of the next size class if similar sets may lie in
    it. Shingles marked in ``common`` are dealt only if the others fill too few
    parts, and all are dealt again by another hash until they fill enough. The similar set
    may have stopped before that, so then a single common key is certain.
    """
    keys, least = [], []
    own = _class(len(found), percent)
    reach = _class(max(1, len(found) * 100 // percent), percent)
    for k, differ, parts in dict.fromkeys((own, reach)):
        if not differ:
            continue  # only equal sets are that similar
        seed, filled = 0, 0
        while filled <= differ:
            dealt = found if seed else found[~common]
            part = mix(dealt, 2 * seed + 1) % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            part = part[order]
            starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(dealt) else np.empty(0, int)
            filled = len(starts)
            if filled:
                content = np.add.reduceat(mix(dealt, 2 * seed + 2)[order], starts)
                keys.append(mix(content ^ mix(part[starts], 1000 * seed + k)))
            seed += 1
        least.append(filled - differ if seed == 1 else 1)
    return (np.concatenate(keys), min(least)) if keys else (np.empty(0, np.uint64), 1)


def _common_slots(docs: DataFrame, width: int) -> np.ndarray:
    """Slots of a hash table of counters that shingles fill far beyond the average."""

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        slots = np.zeros(SLOTS)
        for batch in batches:
            found = [shingles(x, width) for x in batch.column("text").to_pylist()]
            if found:
                slots += np.bincount(np.concatenate(found) % np.uint64(SLOTS), minlength=SLOTS)
        return slots

    slots = sum_over_tasks(utf8(docs), count)
    return slots > slots.mean() + COMMON * (1 + slots.mean()) ** 0.5


def _checksum(found: np.ndarray) -> bytes:
    """Identity of a set of shingles, 16 bytes."""
    return b"".join(mix(found, seed).sum(dtype=np.uint64).tobytes() for seed in (101, 102))


def _node(checksum: bytes) -> int:
    """A class's name among the parts."""
    return int.from_bytes(checksum[:NODE_BYTES], "little")


def _classes(docs: DataFrame, width: int) -> DataFrame:
    """Size and class of each document's shingle set; an empty set has no class."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [shingles(x, width) for x in batch.column("text").to_pylist()]
        classes = [_checksum(x) if len(x) else None for x in sets]
        nodes = [_node(x) if x else None for x in classes]
        columns = [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(classes, pa.binary()), pa.array(nodes, pa.int64())]
        return pa.record_batch(columns, ["doc_id", "n_shingles", "class", "node"])

    return map_batches(utf8(docs, "doc_id"), run, "doc_id long, n_shingles long, class binary, node long")


def _parts(docs: DataFrame, width: int, percent: int, common: Broadcast, sieve: Broadcast | None = None) -> DataFrame:
    """Keys of every document's parts, all or those that the sieve lets through, each with the ``node`` of its class.

    ``least`` is how many of them a similar document has.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        nodes, keys, least = ([np.empty(0, np.int64)] for _ in range(3))
        for text in batch.column("text").to_pylist():
            found = shingles(text, width)
            if not len(found):
                continue
            own, shared = part_keys(found, common.value[found % np.uint64(SLOTS)], percent)
            own = own.view(np.int64)
            if sieve is not None:
                own = own[sieve.value.passes(own)]
            keys.append(own)
            nodes.append(np.full(len(own), _node(_checksum(found))))
            least.append(np.full(len(own), shared))
        return pa.record_batch([pa.array(np.concatenate(x)) for x in (keys, nodes, least)], ["key", "node", "least"])

    return map_batches(utf8(docs), run, "key long, node long, least long")


def _links_of_block(block: pa.Table, percent: int, crossing: bool = False) -> pa.Table:
    """Links of a block's documents, with each other or, ``crossing``, with those of side 1; as few as connect the same."""
    side = np.asarray(block.column("side"))
    sets = [np.frombuffer(x, np.uint64) for x in block.column("shingles").to_pylist()]
    sizes = np.array([len(x) for x in sets])
    left = np.flatnonzero(side == 0)
    right = np.flatnonzero(side == 1) if crossing else left

    def opening(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Documents of which enough lies in the union of the other documents for one of these to be similar."""
        if not len(rows) or not len(others):
            return rows[:0]
        union, held = np.unique(np.concatenate([sets[i] for i in others]), return_counts=True)
        union = union[held > 1] if rows is others else union  # in its own block a document counts itself
        inside = np.isin(np.concatenate([sets[i] for i in rows]), union)
        share = np.add.reduceat(inside.astype(np.int64), np.cumsum(np.r_[0, sizes[rows[:-1]]]))
        return rows[100 * share >= percent * sizes[rows]]

    if right is left:
        left = right = opening(left, left)
    else:
        left = opening(left, right)
        right = opening(right, left)
    a = b = np.empty(0, np.int64)
    if len(left) and len(right):
        union = np.unique(np.concatenate([sets[i] for i in right]))
        shared = np.zeros((len(left), len(right)), np.float32)
        column = {i: np.searchsorted(union, sets[i]) for i in {*left.tolist(), *right.tolist()}}
        inside = {i: c[(c < len(union)) & (union[np.minimum(c, len(union) - 1)] == sets[i])] for i, c in column.items()}

        def matrix(rows: np.ndarray, start: int) -> np.ndarray:
            m = np.zeros((len(rows), SLICE), np.float32)
            for r, i in enumerate(rows.tolist()):
                c = inside[i]
                m[r, c[np.searchsorted(c, start) : np.searchsorted(c, start + SLICE)] - start] = 1
            return m

        for start in range(0, len(union), SLICE):
            shared += matrix(left, start) @ matrix(right, start).T
        both = shared.astype(np.int64)
        hit = 100 * both >= percent * (sizes[left][:, None] + sizes[right][None, :] - both)
        r, c = np.nonzero(hit)
        a, b = spanning_links(left[r], right[c])
    return pa.table({"a": block.column("class").take(pa.array(a)), "b": block.column("class").take(pa.array(b))})


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``percent`` or more, directly or over others.

    ``docs`` has an integer ``doc_id`` and ``text``; other columns are ignored.
    Returns ``doc_id``, ``n_shingles`` (distinct shingles of ``width`` words)
    and ``component_id``, the least id reachable by links. A null or empty text
    has no shingles and no links. Every row is returned: rows that repeat an id are
    documents of their own, with their own texts. A text that occurs only without an id has
    no links, and its ``component_id`` is null.
    """
    context = docs.sparkSession.sparkContext
    common = context.broadcast(_common_slots(docs, width))
    classed = _classes(docs, width).checkpoint()
    least = classed.filter("class is not null").groupBy("class", "n_shingles", "node").agg(F.min("doc_id").alias("rep")).filter("rep is not null").checkpoint()
    ends = F.min("node").alias("a"), F.max("node").alias("z")
    shared = _parts(docs, width, percent, common).groupBy("key").agg(*ends).filter("a < z").select("key").checkpoint()
    sieve = context.broadcast(Sieve(shared))
    held = _with_enough_parts(_parts(docs, width, percent, common, sieve).distinct().join(shared, "key").checkpoint()).checkpoint()
    firsts = held.groupBy("key").agg(*ends).filter("a < z").select("key", "a")
    chains = held.join(firsts, "key").select("a", F.col("node").alias("b")).distinct()
    groups = connected_components(chains).withColumnRenamed("label", "group_id")
    links = _exact_links(docs, least.join(groups, "node"), held, width, percent)
    labels = connected_components(links).select(F.col("node").alias("class"), "label")
    tops = labels.join(least, "class").groupBy("label").agg(F.min("rep").alias("component_id"))
    linked = labels.join(tops, "label").select("class", "component_id")
    components = least.join(linked, "class", "left").select("class", F.coalesce("component_id", "rep").alias("component_id"))
    own = F.when(F.col("class").isNull(), F.col("doc_id"))
    return classed.join(components, "class", "left").select("doc_id", "n_shingles", F.coalesce("component_id", own).alias("component_id"))


def _with_enough_parts(held: DataFrame) -> DataFrame:
    """Shared parts of those nodes that share as many as a similar document must have.

    A passage in common fills a few parts and not that many, so its documents need no comparison.
    """
    enough = held.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.min("least").alias("least")).filter("n >= least")
    return held.join(enough.select("node"), "node", "left_semi")


def _exact_links(docs: DataFrame, members: DataFrame, held: DataFrame, width: int, percent: int) -> DataFrame:
    """Compare the classes of each group block by block.

    ``members`` has each ``class`` with its ``node``, ``group_id``, ``n_shingles`` and ``rep``, the id of a document of
    that class; ``held`` has the shared parts of each node, and the ``least`` number that a similar one has of them.
    """
    blocks = members.groupBy("group_id").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = members.join(blocks, "group_id").select(
        F.col("rep").alias("doc_id"), "class", "node", "group_id", "blocks", F.pmod(F.xxhash64("class"), "blocks").cast("int").alias("block")
    ).checkpoint()
    sieve = docs.sparkSession.sparkContext.broadcast(Sieve(members.select("doc_id")))

    @F.pandas_udf("boolean")
    def may_be_member(ids: pd.Series) -> pd.Series:
        return pd.Series(sieve.value.passes(ids.to_numpy(np.int64)))

    texts = docs.select("doc_id", "text").filter("doc_id is not null").filter(may_be_member("doc_id")).join(members.drop("node"), "doc_id")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [shingles(x, width) for x in batch.column("text").to_pylist()]
        # An id may stand on several texts; only one of them is of this class.
        own = pa.array([len(x) > 0 and _checksum(x) == c for x, c in zip(sets, batch.column("class").to_pylist(), strict=True)], pa.bool_())
        names = ["class", "group_id", "blocks", "block"]
        return pa.record_batch([*map(batch.column, names), pa.array([x.tobytes() for x in sets], pa.binary())], [*names, "shingles"]).filter(own)

    names = "class", "group_id", "blocks", "block"
    sets = map_batches(utf8(texts, *names), run, "class binary, group_id long, blocks int, block int, shingles binary").dropDuplicates(["class"]).checkpoint()
    return _links_within_groups(sets, members.filter("blocks > 1").select("class", "node", "block"), held, percent)


def _links_within_groups(sets: DataFrame, cut: DataFrame, held: DataFrame, percent: int) -> DataFrame:
    """Links that connect what all links within groups connect.

    First every block is compared with itself and with a few members of its group that all
    blocks get. In a group of near copies that already connects all. Two documents that
    are connected need no further look, so then only those outside the group's largest component
    travel, and only to blocks that hold as many of their parts as a similar document must have.
    A block with many visitors takes them in slices. ``cut`` has the classes of groups with several blocks.
    """
    compare = ["group_id", "block", "slice"]
    shared = sets.filter(f"blocks > 1 and block < {SHARED_BLOCKS}").groupBy("group_id", "block").agg(F.min("class").alias("class")).select("class")
    everywhere = sets.join(shared, "class", "left_semi").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).filter("other != block")
    own = sets.select("class", "group_id", "block", "shingles").unionByName(everywhere.select("class", "group_id", F.col("other").alias("block"), "shingles"))
    found = own.withColumns({"slice": F.lit(0), "side": F.lit(0)}).groupBy(*compare).applyInArrow(lambda t: _links_of_block(t, percent), "a binary, b binary").checkpoint()
    if cut.isEmpty():
        return found
    sized = sets.filter("blocks > 1").select("class", "group_id", (F.octet_length("shingles") / 8).alias("n"))
    labelled = sized.join(connected_components(found).withColumnRenamed("node", "class"), "class", "left").withColumn("label", F.coalesce("label", "class"))
    largest = labelled.groupBy("group_id", "label").agg(F.count(F.lit(1)).alias("n")).groupBy("group_id").agg(F.max_by("label", F.struct("n", "label")).alias("largest"))
    apart = labelled.join(largest, "group_id").filter("label != largest").select("class", "group_id", "n")
    placed = held.join(cut, "node").select("key", "class", "block", "least").checkpoint()
    where = placed.select("key", F.col("block").alias("other")).distinct()
    enough = placed.join(apart, "class").join(where, "key").filter("other != block").groupBy("class", "group_id", "n", "other").agg(
        F.count(F.lit(1)).alias("held"), F.min("least").alias("least")
    )
    visits = enough.filter("held >= least").select("class", "group_id", "n", F.col("other").alias("block")).checkpoint()
    slices = visits.groupBy("group_id", "block").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("slices"))
    stored = sets.join(slices, ["group_id", "block"]).select(
        "class", *compare[:2], "shingles", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), F.lit(0).alias("side")
    )
    asking = visits.join(slices, ["group_id", "block"]).join(sets.select("class", "shingles"), "class").select(
        "class", *compare[:2], "shingles", F.pmod(F.xxhash64("class"), "slices").cast("int").alias("slice"), F.lit(1).alias("side")
    )
    more = stored.unionByName(asking).groupBy(*compare).applyInArrow(lambda t: _links_of_block(t, percent, crossing=True), "a binary, b binary")
    return found.unionByName(more)
