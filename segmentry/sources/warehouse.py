"""Storage and catalog registration for a deployment's tables, organised by layer."""

import re
import threading
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from segmentry.functions.text import quoted
from segmentry.schemas import LOG_MONTH
from segmentry.session import bounded_tasks, create_scratch_folder, run_concurrently
from segmentry.sources.folders import Folder
from segmentry.sources.tables import VersionMetadata, Table, Version

RAW = "raw"
LANDING = "landing"
STAGING = "staging"
FEATURES = "features"
SHARED = "shared"
QUALITY = "quality"
REPORTING = "reporting"
MODELS = "models"
STREAMS = "streams"
PRIVACY = "privacy"

# Log bytes per task. A task must sort its input if it spans more months than its open file limit.
LOG_BYTES_PER_TASK = 16 << 20

_MANAGED_VIEW_COMMENT = "The current version of a segmentry table"


class Warehouse:
    """A collection of tables stored under ``<root>/<layer>/<name>``.

    Tables written through ``replace`` are also registered in the Spark catalog as
    ``<namespace>_<layer>.<name>``, so SQL users and shared views can query them.
    Tables with a ``log_month`` column are partitioned by it.
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str = "segmentry"):
        if not re.fullmatch(r"[A-Za-z]\w*", namespace, re.ASCII):
            raise ValueError(f"{namespace!r} cannot start a database name")
        self.spark = spark
        self.root = Folder(spark, root).absolute()
        self.namespace = namespace
        self._catalog_lock = threading.Lock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch space for a job's temporary tables."""
        folder = create_scratch_folder(spark)
        return cls(spark, folder.path, folder.name)

    def folder(self, layer: str, name: str) -> Folder:
        return self.root.child(f"{layer}/{name}")

    def table(self, layer: str, name: str) -> Table:
        return Table(self.folder(layer, name))

    def read(self, layer: str, name: str) -> DataFrame:
        """Read a stored table, or a view if ``layer`` is the shared layer."""
        if layer == SHARED:
            return self.spark.table(self.catalog_name(layer, name))
        return self.table(layer, name).read()

    def replace(
        self,
        layer: str,
        name: str,
        df: DataFrame,
        metadata: VersionMetadata | None = None,
    ) -> DataFrame:
        """Atomically replace the table's contents with ``df`` and return the stored rows."""
        self.replace_together({(layer, name): df}, metadata)
        return self.read(layer, name)

    def replace_together(
        self,
        dfs_by_table: Mapping[tuple[str, str], DataFrame],
        metadata: VersionMetadata | None = None,
    ) -> None:
        """Replace several tables keyed by (layer, name), committing only if all writes succeed."""
        base_versions = {
            table_id: self.table(*table_id).current() for table_id in dfs_by_table
        }

        def write_table(table_id: tuple[str, str]) -> str:
            table = self.table(*table_id)
            df = dfs_by_table[table_id]
            if LOG_MONTH not in df.columns:
                return table.write_part(df)
            with bounded_tasks(self.spark, LOG_BYTES_PER_TASK):
                return table.write_part(df, [LOG_MONTH])

        parts = run_concurrently(self.spark, write_table, dfs_by_table)
        for (table_id, df), part in zip(dfs_by_table.items(), parts, strict=True):
            self._publish(*table_id, base_versions[table_id], part, df.schema, metadata)

    def publish_view(self, view_name: str, layer: str, name: str) -> None:
        """Create or replace a shared view that tracks a stored table's current contents."""
        self.enter_in_catalog(layer, name)
        with self._catalog_lock:
            self._create_database(SHARED)
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.catalog_name(SHARED, view_name)} WITH SCHEMA EVOLUTION"
                f" AS SELECT * FROM {self.catalog_name(layer, name)}"
            )

    def enter_in_catalog(self, layer: str, name: str) -> None:
        """Register the current version as its own external table and point a view at it.

        Spark sessions cache a table's file listing but resolve views on every query, so all
        sessions see the change immediately. The previous version is kept for in-flight queries.
        """
        table = self.table(layer, name)
        if not table.exists():
            raise FileNotFoundError(f"{layer}.{name} has not been built")
        version = table.current()
        view_name = self.catalog_name(layer, name)
        (part,) = version.parts
        is_partitioned = LOG_MONTH in StructType.fromJson(version.schema).names
        catalog, sql = self.spark.catalog, self.spark.sql
        with self._catalog_lock:
            if (
                catalog.tableExists(view_name)
                and catalog.getTable(view_name).description != _MANAGED_VIEW_COMMENT
            ):
                raise ValueError(
                    f"{view_name} belongs to someone else; choose another namespace"
                )
            self._create_database(layer)
        sql(
            f"CREATE TABLE IF NOT EXISTS {view_name}_{part} ({_schema_to_ddl(version.schema)}) USING parquet"
            + (f" PARTITIONED BY ({LOG_MONTH})" if is_partitioned else "")
            + f" LOCATION {quoted(f'{table.folder.path}/{part}')}"
        )
        if is_partitioned:
            catalog.recoverPartitions(f"{view_name}_{part}")
        sql(
            f"CREATE OR REPLACE VIEW {view_name} COMMENT '{_MANAGED_VIEW_COMMENT}' AS TABLE {view_name}_{part}"
        )
        if version.number > 2:
            for stale_part in set(table.version(version.number - 2).parts) - {part}:
                sql(f"DROP TABLE IF EXISTS {view_name}_{stale_part}")

    def catalog_name(self, layer: str, name: str) -> str:
        return f"{self.namespace}_{layer}.{name}"

    def superseded(self) -> list[str]:
        """List the folders no table references any more, which a retention job can delete."""
        return [
            path
            for table_id in self.places()
            for path in self.table(*table_id).superseded()
        ]

    def places(self) -> list[tuple[str, str]]:
        """List the (layer, name) pair of everything stored in the warehouse."""
        layers = self.root.names()
        return [
            (layer, name) for layer in layers for name in self.root.child(layer).names()
        ]

    def _publish(
        self,
        layer: str,
        name: str,
        base_version: Version,
        part: str,
        schema: StructType,
        metadata: VersionMetadata | None,
    ) -> None:
        self.table(layer, name).commit(base_version, [part], schema, metadata)
        self.enter_in_catalog(layer, name)

    def _create_database(self, layer: str) -> None:
        location = quoted(f"{self.root.path}/{layer}")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.namespace}_{layer} LOCATION {location}"
        )


def _schema_to_ddl(schema: dict) -> str:
    fields = StructType.fromJson(schema).fields
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in fields
    )
