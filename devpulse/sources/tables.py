"""Publishing models: views for light layers, atomically replaced tables for marts.

Views are SQL text in the catalog schema of their layer.

A table is published by writing a complete new version into its own folder
and then pointing the catalog entry at it in one metadata operation. Readers
see either the previous version or the new one, never a half-written folder,
and a run that fails part-way leaves the previous table whole. Earlier
versions are left in place for readers still holding them.

Raw tables carry what was merged into them and can't be built again from the models'
inputs. A log beside each records its versions, one row per version, written after the
version's data. The log decides which version is current, so a process whose catalog knows
nothing of the table, or only an older version, goes on where the last one ended. One process
at a time may publish a table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.session import run_id, shared_dir

LAYERS = ("raw", "staging", "intermediate", "marts", "kpi", "reports", "tests")
#: Added to the name of a table while one with other columns takes its place.
SET_ASIDE = "__replaced"
#: Layers whose tables have a log.
LOGGED = ("raw",)


def _shape(schema) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


@dataclass
class Warehouse:
    """A root folder plus one catalog schema per layer.

    ``namespace`` prefixes the schema names so that several independent
    warehouses can share one catalog.
    """

    spark: SparkSession
    root: str
    namespace: str = "devpulse"

    @classmethod
    def in_shared_dir(cls, spark: SparkSession, namespace: str) -> "Warehouse":
        """A warehouse under the cluster's shared folder."""
        return cls(spark, f"{shared_dir(spark)}/warehouse/{namespace}", namespace)

    def schema(self, layer: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.namespace}_{layer}"

    def create_schema(self, layer: str) -> str:
        name = self.schema(layer)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{self.root}/{layer}'"
        )
        return name

    def qualified(self, layer: str, name: str) -> str:
        return f"`{self.schema(layer)}`.`{name}`"

    def _last_version(self, layer: str, name: str) -> tuple[int, str | None]:
        """Number and folder of the last version in the table's log; 0 and None without one."""
        try:
            log = self.spark.read.schema("version long, path string").parquet(f"{self.root}/{layer}/{name}/log")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, None
        last = log.agg(F.max(F.struct("version", "path")).alias("last")).first().last
        return (last.version, last.path) if last else (0, None)

    def _point_to(self, path: str, layer: str, name: str) -> None:
        """Make the catalog's table the version in ``path``."""
        self.create_schema(layer)
        qualified, schema = self.qualified(layer, name), self.spark.read.parquet(path).schema
        if self._registered(layer, name) and _shape(self.spark.table(qualified).schema) == _shape(schema):
            self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(qualified)
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {qualified}")
            self.spark.catalog.createTable(f"{self.schema(layer)}.{name}", path=path, source="parquet", schema=schema)

    def exists(self, layer: str, name: str) -> bool:
        """Whether the table exists, in the catalog or in its log."""
        path = self._last_version(layer, name)[1] if layer in LOGGED else None
        if path:
            self._point_to(path, layer, name)
        return bool(path) or self._registered(layer, name)

    def _registered(self, layer: str, name: str) -> bool:
        """Whether the catalog has the table; one set aside by a run that stopped before replacing it comes back."""
        found = self.spark.catalog.tableExists(f"{self.schema(layer)}.{name}")
        if not found and self.spark.catalog.tableExists(f"{self.schema(layer)}.{name}{SET_ASIDE}"):
            self._rename(layer, name + SET_ASIDE, name)
            return True
        return found

    def _rename(self, layer: str, old: str, new: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified(layer, old)} RENAME TO {self.qualified(layer, new)}")

    def table(self, layer: str, name: str, otherwise: DataFrame | None = None) -> DataFrame:
        """The table's current version, or ``otherwise`` if there is none."""
        found = self.exists(layer, name)
        return self.spark.table(self.qualified(layer, name)) if found or otherwise is None else otherwise

    def tables(self, layer: str) -> list[str]:
        rows = self.spark.sql(f"SHOW TABLES IN `{self.schema(layer)}`").collect()
        return sorted(r["tableName"] for r in rows if not r["isTemporary"])

    def create_empty(self, layer: str, name: str, ddl: str) -> None:
        """Create an empty table with a fixed schema unless it exists."""
        self.create_schema(layer)
        if self.exists(layer, name):
            return
        empty = self.spark.createDataFrame([], ddl)
        self.publish_table(empty, layer, name)

    def publish_table(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Write ``df`` as a new version and switch the table to it atomically."""
        self.create_schema(layer)
        path = f"{self.root}/{layer}/{name}/v-{run_id()}"
        df.write.mode("errorifexists").parquet(path)
        qualified = self.qualified(layer, name)
        if layer in LOGGED:
            entry = [(self._last_version(layer, name)[0] + 1, path)]
            log = self.spark.createDataFrame(entry, "version long, path string").coalesce(1)
            log.write.mode("append").parquet(f"{self.root}/{layer}/{name}/log")
            self._point_to(path, layer, name)
            return self.spark.table(qualified)
        replaced = self._registered(layer, name)
        if replaced:
            current = self.spark.table(qualified).schema
            if _shape(current) == _shape(df.schema):
                self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
                self.spark.catalog.refreshTable(qualified)
                return self.spark.table(qualified)
            # Columns changed: the old table stays under another name until the new one is there.
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(layer, name + SET_ASIDE)}")
            self._rename(layer, name, name + SET_ASIDE)
        self.spark.catalog.createTable(
            f"{self.schema(layer)}.{name}", path=path, source="parquet", schema=df.schema
        )
        if replaced:
            self.spark.sql(f"DROP TABLE {self.qualified(layer, name + SET_ASIDE)}")
        return self.spark.table(qualified)

    def publish_view(self, text: str, layer: str, name: str) -> DataFrame:
        """Keep a query in the layer's schema; it is evaluated whenever it is read."""
        self.create_schema(layer)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(layer, name)} AS {text}")
        return self.spark.table(self.qualified(layer, name))
