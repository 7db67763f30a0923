"""Take landed files in continuously, each once, with Structured Streaming.

Every landed feed is a file stream that is appended to a Parquet table in the
load's own folder. The checkpoint and the log that Spark keeps beside the
appended files record which files have been taken in, so a load may stop at any
point and start again in another process: no page is lost and none counts twice.

The merged raw tables are computed from what has arrived, by the same merge that
a batch run uses. A detail document may therefore land before or after its list
page, and the batches in which files arrive cannot change a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.schemas import LANDED_FILES
from devpulse.sources.landed import require_ids
from devpulse.sources.raw import LANDED_TABLES, Landed, scan_table


def take_in(spark: SparkSession, landing_dir: str, state_dir: str, feed: str, max_files: int | None = None) -> DataFrame:
    """Append the new files of ``feed`` and return all that has arrived so far.

    A feed's files are ``<landing_dir>/<feed>*.parquet``, single files or
    folders of part files. A page that lists a document without id stops the
    load before the page is recorded, so a start after its repair goes on.
    """
    reader = spark.readStream.schema(LANDED_FILES[feed])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    pages = reader.parquet(f"{landing_dir.rstrip('/')}/{feed}*.parquet")
    if feed != "pr_details":
        pages = pages.withColumn("body", require_ids(F.col("body")))
    query = (
        pages.writeStream.format("parquet")
        .option("path", f"{state_dir}/{feed}.parquet")
        .option("checkpointLocation", f"{state_dir}/checkpoints/{feed}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return scan_table(spark, state_dir, feed, LANDED_FILES[feed])


def arrived(spark: SparkSession, landing_dir: str, state_dir: str, *feeds: str, max_files: int | None = None) -> Landed:
    """Take in the named feeds; the others are None in the result.

    Runs until every file that has landed is taken in, then returns, so a
    scheduler can start it as often as files land.
    """
    return Landed(*(take_in(spark, landing_dir, state_dir, t, max_files) if t in feeds else None for t in LANDED_TABLES))
