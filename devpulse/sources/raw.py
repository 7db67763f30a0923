"""Reading stored and landed tables by name from a data folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from devpulse.schemas import LANDED_FILES, RAW_ENVELOPES

RAW_TABLES = ("pull_requests", "reviews", "issues", "commits")
LANDED_TABLES = ("pr_pages", "pr_details", "review_pages", "issue_pages", "commit_pages")


def scan_table(spark: SparkSession, data_dir: str, name: str, schema: str | None = None) -> DataFrame:
    """A Parquet table ``<data_dir>/<name>.parquet``, read with ``schema`` if given."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Raw:
    """The four raw envelope tables of one repository."""

    pull_requests: DataFrame
    reviews: DataFrame
    issues: DataFrame
    commits: DataFrame
    #: What SQL text calls the four tables, if it can name them.
    names: tuple[str, ...] | None = None

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Raw":
        names = tuple(f"parquet.`{data_dir.rstrip('/')}/{t}.parquet`" for t in RAW_TABLES)
        return cls(*(scan_table(spark, data_dir, t, RAW_ENVELOPES[t]) for t in RAW_TABLES), names)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


@dataclass(frozen=True)
class Landed:
    """Files of the next run as they landed: list pages and detail documents."""

    pr_pages: DataFrame
    pr_details: DataFrame
    review_pages: DataFrame
    issue_pages: DataFrame
    commit_pages: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Landed":
        return cls(*(scan_table(spark, data_dir, t, LANDED_FILES[t]) for t in LANDED_TABLES))
