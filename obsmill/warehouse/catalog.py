"""Registration of a warehouse's tables and log view in the Spark SQL catalog."""

from __future__ import annotations

import hashlib
from urllib.parse import unquote

from pyspark.sql import DataFrame

from obsmill.operators.flatten import parse_observations
from obsmill.schemas import LOAD_OFFSET, OBSERVATION, to_ddl
from obsmill.sources.folders import Folder
from obsmill.sources.stored import BatchTable

OBSERVATION_TABLE = "observations"
OFFSET_TABLE = "load_offsets"
LOG_VIEW = "typed_observation_log"


class Catalog:
    """A database of two external tables over a warehouse's folders, and a view of its log.

    `observations` is partitioned by the UTC `result_date` and by the `batch` that loaded the rows.
    `load_offsets` points at the latest high-water marks. The default database name is derived from
    a hash of the warehouse's folder URI, to avoid collisions between warehouses.
    """

    def __init__(
        self,
        folder: Folder,
        rows: BatchTable,
        offsets: BatchTable,
        database: str | None,
    ):
        self._folder = folder
        self._rows = rows
        self._offsets = offsets
        self._spark = folder.spark
        digest = hashlib.sha256(folder.qualified_uri().encode()).hexdigest()
        self.database = database or f"warehouse_{digest[:12]}"
        self.observations = f"`{self.database}`.{OBSERVATION_TABLE}"
        self.offsets = f"`{self.database}`.{OFFSET_TABLE}"

    def name_log(self, log: DataFrame) -> None:
        parse_observations(log).createOrReplaceTempView(LOG_VIEW)

    def add_rows(self, batch: int) -> None:
        """Register a published batch's partitions in the observation table. Idempotent."""
        if not self._spark.catalog.tableExists(self.observations):
            schema = OBSERVATION | {"batch": "bigint", "result_date": "date"}
            table_ddl = (
                f"({to_ddl(schema)}) USING ORC PARTITIONED BY (batch, result_date)"
            )
            self._create(self.observations, table_ddl, self._rows.folder.create())
            self._spark.catalog.recoverPartitions(self.observations)
        elif date_folders := self._rows.batch_folder(batch).children("result_date="):
            partition_values = (
                unquote(folder.name.partition("=")[2]) for folder in date_folders
            )
            literals = (
                "NULL" if value.startswith("_") else f"'{value}'"
                for value in partition_values
            )
            partition_specs = " ".join(
                f"PARTITION (batch = {batch}, result_date = {v})" for v in literals
            )
            self._spark.sql(
                f"ALTER TABLE {self.observations} ADD IF NOT EXISTS {partition_specs}"
            )
            self._spark.catalog.refreshTable(self.observations)

    def show_marks(self, batch: int) -> None:
        """Point the offset table at a published snapshot."""
        snapshot = self._offsets.batch_folder(batch)
        if self._spark.catalog.tableExists(self.offsets):
            self._spark.sql(
                f"ALTER TABLE {self.offsets} SET LOCATION {_quote_path(snapshot)}"
            )
        else:
            self._create(
                self.offsets, f"({to_ddl(LOAD_OFFSET)}) USING PARQUET", snapshot
            )

    def sql(self, query: str) -> DataFrame:
        """Run a query that references the two tables by unqualified name, or the log view."""
        catalog = self._spark.catalog
        if catalog.tableExists(LOG_VIEW):
            catalog.refreshTable(LOG_VIEW)
        previous_database = catalog.currentDatabase()
        catalog.setCurrentDatabase(self.database)
        try:
            return self._spark.sql(query)
        finally:
            catalog.setCurrentDatabase(previous_database)

    def _create(self, table: str, table_ddl: str, location: Folder) -> None:
        database_ddl = f"`{self.database}` LOCATION {_quote_path(self._folder)}"
        self._spark.sql(f"CREATE DATABASE IF NOT EXISTS {database_ddl}")
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} {table_ddl} LOCATION {_quote_path(location)}"
        )


def _quote_path(folder: Folder) -> str:
    """Return a folder's fully qualified path as an escaped SQL string literal."""
    escaped = unquote(folder.qualified_uri()).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
