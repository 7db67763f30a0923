"""Identity clusters: contributor keys that belong to one account.

A commit that names both an account id and an email links the id key to
the email key. Clusters are the connected components of those links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.functions import contributor_key
from devpulse.operators.components import connected_components


def identity_links(stg_commits: DataFrame) -> DataFrame:
    """Links (a, b) between an account's id key and the email key of its commits."""
    sides = [
        F.struct(F.col(f"{who}_id").alias("id"), F.col(f"{who}_email").alias("email")) for who in ("author", "committer")
    ]
    ends = stg_commits.select(F.inline(F.array(*sides))).filter("id is not null and email is not null").distinct()
    return ends.select(
        contributor_key(F.col("id"), F.lit(None), F.lit(None)).alias("a"), F.md5(F.concat(F.lit("email_"), "email")).alias("b")
    )


def identity_clusters(activity: DataFrame, stg_commits: DataFrame) -> DataFrame:
    """One row per contributor key with its cluster's least key and size."""
    nodes = activity.filter(F.col("contributor_key").isNotNull()).select(F.col("contributor_key").alias("node")).distinct().checkpoint()
    ends = [nodes.withColumnRenamed("node", end) for end in ("a", "b")]
    links = identity_links(stg_commits).join(ends[0], "a", "left_semi").join(ends[1], "b", "left_semi")
    labels = nodes.join(connected_components(links), "node", "left").withColumn("label", F.coalesce("label", "node"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("contributor_key"),
        F.col("label").alias("cluster_key"),
        F.col("cluster_size").cast("bigint"),
    )
