"""Connected components of a graph given as a table of links.

Every round hooks each node under its least neighbour, shortens the resulting
trees by pointer jumping and contracts the links to the trees' roots. Links
inside one tree disappear, so the loop ends when none is left: a star takes
one round and a chain of n nodes about log(n). Tables of a round are written
to the session's checkpoint folder, which bounds the lineage and survives lost
executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JUMPS = 2


def connected_components(links: DataFrame) -> DataFrame:
    """Least node of the component of every linked node: columns ``node`` and ``label``.

    ``links`` has columns ``a`` and ``b`` of one orderable type. Links that
    repeat, point at their own node or have a null end are allowed; nodes
    without a link to another node are not in the result.
    """
    edges = _both_ways(links.select("a", "b")).checkpoint()
    labels = None
    while True:
        roots = edges.groupBy("a").agg(F.min("b").alias("b")).select(
            F.col("a").alias("node"), F.least("a", "b").alias("root")
        )
        for _ in range(JUMPS):
            up = roots.select(F.col("node").alias("root"), F.col("root").alias("above"))
            roots = roots.join(up, "root").select("node", F.col("above").alias("root"))
        roots = roots.checkpoint()
        if labels is None:
            labels = roots.select("node", F.col("root").alias("label"))
        else:
            up = roots.select(F.col("node").alias("label"), "root")
            labels = (
                labels.join(up, "label", "left")
                .select("node", F.coalesce("root", "label").alias("label"))
                .checkpoint()
            )
        ra = roots.select(F.col("node").alias("a"), F.col("root").alias("ra"))
        rb = roots.select(F.col("node").alias("b"), F.col("root").alias("rb"))
        contracted = edges.join(ra, "a").join(rb, "b").select(F.col("ra").alias("a"), F.col("rb").alias("b"))
        edges = contracted.filter(F.col("a") != F.col("b")).distinct().checkpoint()
        if edges.isEmpty():
            return labels


def _both_ways(links: DataFrame) -> DataFrame:
    there = links.filter(F.col("a") != F.col("b"))
    return there.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
                        .alias("e")).select("e.a", "e.b").distinct()
