"""Session settings every job relies on, and where shared files go."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SHARED_DIR_CONF = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session settings the models depend on.

    Instants are converted to wall-clock time explicitly, so the session zone
    must be UTC for casts between instants and local times to be neutral.
    ANSI mode makes casts of payload text strict: a malformed number fails.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Tables written by jobs and reliable checkpoints live under it, so they
    survive the loss of any executor.
    """
    path = spark.conf.get(SHARED_DIR_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            f"{SHARED_DIR_CONF} is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``Dataset.checkpoint`` write to the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd")


def run_id() -> str:
    """A fresh id that names the files of one run."""
    return uuid.uuid4().hex[:12]
