"""Output locations for jobs: lake directories, watermarks and warehouse tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from barolake.schema import Schema
from barolake.scratch import new_scratch_path, unique_name
from barolake.sources.lake import (
    DEFAULT_BUCKETS,
    LakeTable,
    PartitionLevel,
    by_bucket,
    by_date,
)
from barolake.sources.last_id import LastIdMarker
from barolake.sources.marks import MarkStore
from barolake.sources.sql import Database
from barolake.sources.warehouse import (
    CatalogTable,
    DatabaseTable,
    NamedTable,
    WarehouseTable,
)
from barolake.weather.rules import CURRENT, HISTORY, WAREHOUSE_TEXT_LENGTH
from barolake.weather.tables import SCHEMAS, table_path

BRONZE_HOUR_PARTITIONS = ("update_date", "update_hour")
SILVER_HOUR_PARTITIONS = ("obs_date", "obs_hour")
RUN_DATE = by_date("run_utc")
HOUR_DATE = by_date("hour_time")


@dataclass(frozen=True)
class Workspace:
    """A data lake under ``root``. The warehouse is ``database`` if set, otherwise Spark's catalog.

    ``n_buckets`` is the bucket count for tables bucketed by location. If it changes, the next
    write to such a table repartitions it. ``targets`` maps ``warehouse_current`` and
    ``warehouse_history`` to custom names, given as ``table`` or ``schema.table``.
    """

    spark: SparkSession
    root: str
    database: Database | None = None
    n_buckets: int = DEFAULT_BUCKETS
    targets: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace in the shared checkpoint directory, as the default for jobs."""
        return cls(spark, new_scratch_path(spark))

    @property
    def tables_dir(self) -> str:
        """The directory for responses, bronze tables and watermarks. Usable as job input."""
        return self.path("tables")

    def path(self, name: str) -> str:
        """Return the full path of a directory in the lake."""
        return f"{self.root}/{name}"

    def new_edition(self, name: str) -> str:
        """Return a new timestamped subdirectory path for output that is regenerated on each run."""
        return self.path(f"{name}/{unique_name()}")

    def table(
        self, name: str, schema: Schema, partition_by: Sequence[str | PartitionLevel]
    ) -> LakeTable:
        """Return the lake table with the given name."""
        return LakeTable(self.spark, self.path(name), schema, partition_by)

    def bucketed_table(
        self, name: str, schema: Schema, key: str = "location_name"
    ) -> LakeTable:
        """Return a lake table bucketed by location."""
        return self.table(name, schema, [by_bucket(key, self.n_buckets)])

    def runs(self) -> LakeTable:
        """Return the log of ingestion runs that called the API."""
        return self._input_table("ingest_runs", {}, [])

    def landing(self, responses_table: str) -> LakeTable:
        """Return the landing table for one endpoint's responses."""
        return self._input_table(responses_table, {}, [RUN_DATE])

    def bronze_current(self) -> LakeTable:
        """Return the snapshot table. Rows ingested here also have ``request_id`` and a raw body."""
        extra_columns = {"request_id": "bigint", "body": "string"}
        buckets = by_bucket("location_name", self.n_buckets)
        return self._input_table("bronze_current", extra_columns, [buckets])

    def bronze_history(self) -> LakeTable:
        """Return the hourly readings. Rows ingested here also have ``request_id`` and ``hour_pos``.

        ``mark_before`` is the watermark a reading had to exceed to be ingested, and ``n_merged``
        is the number of source rows that a compacted row represents.
        """
        lineage_columns = {
            "request_id": "bigint",
            "hour_pos": "int",
            "mark_before": "timestamp_ntz",
        }
        extra_columns = {**lineage_columns, "n_merged": "bigint"}
        return self._input_table(
            "bronze_history", extra_columns, BRONZE_HOUR_PARTITIONS, [HOUR_DATE]
        )

    def archived_history(self) -> LakeTable:
        """Return the hourly readings archived from :meth:`bronze_history`."""
        return self.table(
            "archive/bronze_history", self.bronze_history().schema, ["update_date"]
        )

    def silver_current(self) -> LakeTable:
        """Return the latest cleaned conditions for each location."""
        return self.bucketed_table("silver/current", CURRENT.schema)

    def silver_history(self) -> LakeTable:
        """Return the latest cleaned reading for each location, partitioned by date and hour."""
        return self.table("silver/history", HISTORY.schema, SILVER_HOUR_PARTITIONS)

    def latest_readings(self) -> LakeTable:
        """Return one cleaned reading per location. Unlike :meth:`silver_history`, does not grow."""
        return self.bucketed_table("silver/latest_readings", HISTORY.schema)

    def last_id(self, name: str) -> LastIdMarker:
        """Return the marker that records the highest ID assigned for the named dataset."""
        return LastIdMarker(self.spark, self.path(f"state/last_id/{name}"))

    def set_aside(self, responses_table: str, failed_df: DataFrame) -> None:
        """Idempotently quarantine unusable responses with their raw body and ``outcome``."""
        schema = {**SCHEMAS[responses_table], "outcome": "string"}
        quarantine_table = self.table(
            f"set_aside/{responses_table}", schema, [RUN_DATE]
        )
        quarantine_table.append_missing(failed_df, ["request_id"])

    def marks(self) -> MarkStore:
        """Return this lake's watermark store."""
        return MarkStore(self.spark, table_path(self.tables_dir, "ingest_marks"))

    def warehouse_table(self, name: str) -> WarehouseTable:
        """Return ``warehouse_current`` or ``warehouse_history``. The table may not exist yet."""
        varchar_type = f"varchar({WAREHOUSE_TEXT_LENGTH})"
        schema = {
            c: varchar_type if t == "string" else t for c, t in SCHEMAS[name].items()
        }
        path = self.path(f"warehouse/{name}")
        target = self.targets.get(name)
        if self.database is not None:
            return DatabaseTable(
                self.spark, target or name, schema, path, self.database
            )
        if target is not None:
            return NamedTable(self.spark, target, schema, path)
        return CatalogTable(self.spark, name, schema, path)

    def _input_table(
        self,
        name: str,
        extra_columns: Schema,
        partition_by: Sequence[str | PartitionLevel],
        skip_by: Sequence[PartitionLevel] = (),
    ) -> LakeTable:
        path = table_path(self.tables_dir, name)
        return LakeTable(
            self.spark, path, {**SCHEMAS[name], **extra_columns}, partition_by, skip_by
        )
