"""A manifest that proves, row by row, what a dataset holds.

Rows are hashed, and every few neighbours of a level are hashed into one node of
the next, until one root is left for each group of rows; the groups' roots form a tree of
their own. Whoever knows the last root can check a row from its hash and the
siblings on its way up, without the other rows.

A level is one string of hexadecimal hashes of fixed width, so nodes are substrings.
Rows of a group are numbered and cut into aligned blocks. A block builds its levels by itself, and
its last node is a row of the next, much smaller table of nodes, which is treated in the same way. On the way
back down each block gets the siblings above it. No task holds more than a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hexadecimal digits of a hash.
WIDTH = 64
#: Levels that a block builds.
HEIGHT = 8


def row_hash(*columns: Column) -> Column:
    """Hash of a row: each value with its length in bytes, ``-`` for a null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that a row's hash leads to."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def proof_hash(siblings: Column) -> Column:
    """Hash of all siblings, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def _cut(level: Column, start: Column, n: Column) -> Column:
    """``n`` nodes of a level from the place ``start``."""
    return F.substring(level, start * WIDTH + 1, n * WIDTH)


def _parents(level: Column, run: int) -> Column:
    """The next level: a hash of every ``run`` nodes in a row, of fewer at the end."""
    starts = F.sequence(F.lit(0), (F.octet_length(level) / WIDTH).cast("int") - 1, F.lit(run))
    return F.array_join(F.transform(starts, lambda i: F.sha2(_cut(level, i, F.lit(run)), 256)), "")


def _flanks(levels: Column, place: Column, run: int) -> Column:
    """What stands left and right of a node of the lowest level, and of its ancestors, in their runs."""

    def of_level(level: Column, height: Column) -> Column:
        at = F.floor(place / F.pow(F.lit(run), height)).cast("int")
        first = at - at % run
        return F.struct(_cut(level, first, at - first).alias("left"), _cut(level, at + 1, first + run - 1 - at).alias("right"))

    return F.transform(levels, of_level)


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` (``tree``, ``key``, ``hash`` and others) with their ``place`` in the order of their tree and its ``size``."""
    order = ["tree", "key", "hash"]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = ordered.withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}).checkpoint()
    parts = ordered.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")  # a partition holds neighbours, so this is about one row for each partition
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    starts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return ordered.join(starts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def _grow(nodes: DataFrame, run: int) -> list[DataFrame]:
    """Blocks of every round, from the rows up to one block for each tree.

    A block has its members in order, the levels below its last node, and that ``node``.
    """
    most = run**HEIGHT
    steps = sum(((F.col("size") > run**k).cast("int") for k in range(HEIGHT)), F.lit(0))
    rounds = []
    while True:
        members = F.array_sort(F.collect_list(F.struct("place", *(c for c in nodes.columns if c not in ("tree", "size", "place")))))
        blocks = nodes.groupBy("tree", "size", F.floor(F.col("place") / most).alias("block")).agg(members.alias("members"))
        lowest = F.array(F.array_join(F.transform("members", lambda m: m["hash"]), ""))
        built = F.aggregate(
            F.slice(F.array(*map(F.lit, range(HEIGHT))), F.lit(1), steps), lowest,
            lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1), run))),
        )
        blocks = blocks.withColumn("levels", built).select(
            "tree", "size", "block", "members", F.slice("levels", F.lit(1), F.size("levels") - 1).alias("levels"), F.element_at("levels", -1).alias("node")
        ).checkpoint()
        rounds.append(blocks)
        if blocks.filter(F.col("size") > most).isEmpty():
            return rounds
        nodes = blocks.select("tree", F.ceil(F.col("size") / most).alias("size"), F.col("block").alias("place"), F.col("node").alias("hash"))


def _descend(rounds: list[DataFrame], above: DataFrame, run: int) -> DataFrame:
    """Rows with the siblings of all levels; ``above`` has those above each ``tree`` and columns for all its rows."""
    kept = [c for c in above.columns if c not in ("tree", "siblings")]
    above = above.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(rounds):
        each = F.transform("members", lambda m, i: F.struct(m.alias("m"), F.concat(_flanks(F.col("levels"), i, run), F.col("siblings")).alias("siblings")))
        rows = blocks.join(above, ["tree", "block"]).select("tree", *kept, F.inline(each))
        above = rows.select("tree", *kept, "siblings", F.col("m.place").alias("block"))
    return rows.select("m.*", *kept, "siblings").drop("place")


def build_manifest(rows: DataFrame, group: str, key: str, run: int = 2) -> DataFrame:
    """Add to each of ``rows`` its place in a tree of hashes.

    ``rows`` has the hash of each row as ``leaf``, and columns that name its ``group``
    and order it in there; all are kept. Each group has a tree over its rows in
    ascending order, and the groups' roots, in ascending order of their names, have one
    over them. ``run`` nodes in a row, or what is left at the end, have one parent; a single
    node is a root itself. Adds ``subroot`` (the group's), ``root`` (of all) and
    ``siblings``: per level what stands ``left`` and ``right`` of the row's ancestor in its run.

    Rows without a group form one, which comes first, as do rows without a key. Rows that
    repeat a key stand side by side in the order of their hashes. No rows give no tree.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(key).alias("key"), F.col("leaf").alias("hash"), F.struct(*rows.columns).alias("row")).checkpoint()
    rounds = _grow(_numbered(leaves), run)
    subroots = rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("node").alias("hash"))
    upper = _grow(_numbered(subroots), run)
    root = upper[-1].select("tree", F.col("node").alias("root"), F.array().cast("array<struct<left:string,right:string>>").alias("siblings"))
    above = _descend(upper, root, run).select(F.col("key").alias("tree"), F.col("hash").alias("subroot"), "root", "siblings")
    return _descend(rounds, above, run).select("row.*", "subroot", "root", "siblings")
