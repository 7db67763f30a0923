"""Every known version of each PR and issue, with the time it was valid.

Loads and merges keep only the newest version. The history is a raw table of its own to which
each run adds the versions it finds. It is replaced as a whole, so a run that stops leaves it as
it was, and a run over the same files changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devpulse.config import DEFAULTS, Settings
from devpulse.functions import label_names, parse_once, to_instant
from devpulse.plans import upsert
from devpulse.schemas import VERSION
from devpulse.sources.raw import Landed, Raw
from devpulse.sources.tables import Warehouse

TABLE = "snapshot_versions"
VERSION_COLUMNS = "item_type string, id string, updated_at timestamp, payload string"
#: Of two versions of the same update time the one from the later of these places counts, as in a merge.
STORED, KNOWN, LANDED = range(3)


def extend_history(wh: Warehouse, seed: Raw, landed: Landed, settings: Settings = DEFAULTS) -> DataFrame:
    """Add all stored and landed versions to the warehouse's history and return its table."""
    found = [
        ("pull_request", seed.pull_requests, STORED),
        ("pull_request", upsert.landed_pull_requests(landed, settings.as_of, settings), LANDED),
        ("issue", seed.issues, STORED),
        ("issue", upsert.landed_issues(landed, settings.as_of, settings), LANDED),
    ]
    updated = to_instant(F.get_json_object("payload", "$.updated_at")).alias("updated_at")
    new = [rows.select(F.lit(kind).alias("item_type"), "id", updated, "payload", F.lit(place).alias("place")) for kind, rows, place in found]
    known = wh.table("raw", TABLE, otherwise=wh.spark.createDataFrame([], VERSION_COLUMNS)).withColumn("place", F.lit(KNOWN))
    versions = reduce(DataFrame.unionByName, new, known).groupBy("item_type", "id", "updated_at").agg(F.max(F.struct("place", "payload")).alias("v"))
    return wh.publish_table(versions.select("item_type", "id", "updated_at", "v.payload"), "raw", TABLE)


def snapshot_history(versions: DataFrame) -> DataFrame:
    """Each version with the time from its update to the item's next one; the newest has no end.

    A version without an update time comes first.
    """
    item = Window.partitionBy("item_type", "id").orderBy("updated_at")
    timed = versions.withColumn("valid_to", F.lead("updated_at").over(item))
    return parse_once(timed, "payload", VERSION, *timed.columns).select(
        "item_type", "id", F.col("updated_at").alias("valid_from"), "valid_to",
        F.col("j.state").alias("state"), F.col("j.title").alias("title"), label_names("j.labels").alias("label_names"), "payload",
    )
