"""Typed, append-only warehouse tables with a serial ``id``, in Spark's catalog or a database."""

import hashlib
import math
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barolake import files
from barolake.functions.clock import DAY, to_date, time_literal
from barolake.operators.numbering import number_rows
from barolake.schema import Schema, ddl, text_limit
from barolake.scratch import unique_name
from barolake.session import run_concurrently
from barolake.sources.lake import LakeTable, by_date
from barolake.sources.last_id import LastIdMarker
from barolake.sources.sql import Database

# Spark types whose standard SQL name differs.
_SQL_TYPES = {"double": "double precision", "timestamp_ntz": "timestamp"}


class WarehouseTable(ABC):
    """A table whose first column is a serial ``id``. Concurrent writers are not supported.

    Rows that violate the declared types are written to ``rejects`` in ``folder``, never truncated.
    A load scans only the dates present in its input, based on the table's first timestamp column.
    """

    def __init__(
        self, spark: SparkSession, name: str, schema: Schema, folder: str
    ) -> None:
        self.spark = spark
        self.name = name
        self.schema = schema
        rejects_schema = {
            c: "string" if text_limit(t) else t for c, t in schema.items() if c != "id"
        }
        self.rejects = LakeTable(spark, f"{folder}/rejects", rejects_schema)
        self._time = next(
            name for name, dtype in schema.items() if dtype == "timestamp_ntz"
        )

    @abstractmethod
    def create_if_absent(self, rows: DataFrame | None = None) -> "WarehouseTable":
        """Create the table, optionally seeded with ``rows``. An existing table is unchanged."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return all rows."""

    @abstractmethod
    def append(self, rows: DataFrame) -> None:
        """Atomically append rows that already have ids. On failure, raise and append nothing."""

    @abstractmethod
    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows`` in a single operation."""

    def last_id(self) -> int:
        """Return the maximum stored id, or 0 for an empty table."""
        return self.read().agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]

    def lacks(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose key is not in the table. ``rows`` is evaluated twice.

        ``keys`` must uniquely identify each row and include the timestamp column.
        """
        existing_df = self._read_dates(rows.agg(self._dates()).first()[0])
        return rows.join(existing_df.select(*keys).distinct(), list(keys), "left_anti")

    def load(self, rows: DataFrame, order: Sequence[str]) -> DataFrame:
        """Append rows with sequential ids assigned in a unique ``order``, and return the new rows.

        ``rows`` is evaluated more than once, and its timestamp column must be non-null.
        """
        last_id = self.last_id()
        numbered_df = self._number(rows, order, last_id)
        n_rows, dates = numbered_df.agg(F.count("*"), self._dates()).first()
        if n_rows:
            self._append_up_to(numbered_df, last_id + n_rows)
        return self._read_dates(dates).filter(F.col("id") > last_id)

    def load_in_parts(
        self, rows: DataFrame, order: Sequence[str], n_batches: int
    ) -> Iterator[int]:
        """Like :meth:`load`, but commit in equal batches, yielding the running count after each."""
        last_id = self.last_id()
        numbered_df = self._number(rows, order, last_id)
        n_rows, n_loaded = numbered_df.count(), 0
        while n_loaded < n_rows:
            offset = n_loaded
            n_loaded = min(n_rows, n_loaded + math.ceil(n_rows / n_batches))
            batch_df = numbered_df.filter(
                F.col("id").between(last_id + offset + 1, last_id + n_loaded)
            )
            self._append_up_to(batch_df, last_id + n_loaded)
            yield n_loaded

    def _number(self, rows: DataFrame, order: Sequence[str], last_id: int) -> DataFrame:
        """Quarantine invalid rows and assign ids to the valid ones."""
        typed_df = self.rejects.conform(rows)
        is_invalid = self._breaks_types()
        numbered_df, _ = run_concurrently(
            self.spark,
            lambda: number_rows(
                typed_df.filter(~is_invalid), order, "id", start=last_id + 1
            ),
            lambda: self.rejects.append_missing(
                typed_df.filter(is_invalid), typed_df.columns
            ),
        )
        return numbered_df

    def _append_up_to(self, rows: DataFrame, last_id: int) -> None:
        self.append(rows)

    def _dates(self) -> Column:
        return F.collect_set(to_date(F.col(self._time)))

    def _read_dates(self, dates: Sequence[date]) -> DataFrame:
        """Read the rows for the given dates. The result may also include dates in between."""
        first, last = (
            time_literal(agg_fn(dates, default=None)) for agg_fn in (min, max)
        )
        return self.read().filter(
            (F.col(self._time) >= first) & (F.col(self._time) < last + DAY)
        )

    def _breaks_types(self) -> Column:
        limits = {name: text_limit(dtype) for name, dtype in self.schema.items()}
        too_long = [F.length(name) > limit for name, limit in limits.items() if limit]
        return F.coalesce(reduce(or_, too_long, F.lit(False)), F.lit(False))


class CatalogTable(WarehouseTable):
    """A lake-owned Parquet table in Spark's catalog, stored under ``folder``.

    Date partitioning and a persisted last id keep the cost of a load independent of table size.
    Each table version has its own subfolder, so an overwrite writes a new version and then points
    the catalog at it. The table name is suffixed with a hash of the folder to avoid collisions
    between lakes that share a catalog.
    """

    def __init__(
        self, spark: SparkSession, name: str, schema: Schema, folder: str
    ) -> None:
        suffix = hashlib.sha256(folder.encode()).hexdigest()[:12]
        super().__init__(spark, f"{name}_{suffix}", schema, folder)
        self._folder = f"{folder}/contents"
        self._last_id = LastIdMarker(spark, f"{folder}/last_id")
        self._date = by_date(self._time)

    def create_if_absent(self, rows: DataFrame | None = None) -> "CatalogTable":
        if not self.spark.catalog.tableExists(self.name):
            self._register(self._newest_content() or self._new_content(rows))
        return self

    def read(self) -> DataFrame:
        return self.spark.table(self.name).drop(self._date.name)

    def last_id(self) -> int:
        return self._last_id.get(self.read, "id")

    def append(self, rows: DataFrame) -> None:
        self._last_id.forget()
        self._with_date(rows).write.insertInto(self.name)

    def replace(self, rows: DataFrame) -> None:
        self._last_id.forget()
        location = self._new_content(rows)
        self.spark.sql(f"DROP TABLE {self.name}")
        self._register(location)

    def _append_up_to(self, rows: DataFrame, last_id: int) -> None:
        with self._last_id.moving_to(last_id):
            self.append(rows)

    def _read_dates(self, dates: Sequence[date]) -> DataFrame:
        partition_filter = F.col(self._date.name).isin(dates)
        return (
            self.spark.table(self.name).filter(partition_filter).drop(self._date.name)
        )

    def _register(self, location: str) -> None:
        if any(
            name.endswith(".parquet") for name in files.list_dir(self.spark, location)
        ):
            # Rewrite unpartitioned data, which a partitioned table would otherwise ignore.
            location = self._new_content(self.spark.read.parquet(location))
        columns = ddl({**self.schema, self._date.name: self._date.data_type})
        self.spark.sql(
            f"CREATE TABLE {self.name} ({columns}) USING parquet "
            f"PARTITIONED BY ({self._date.name}) LOCATION {{path}}",
            path=location,
        )
        self.spark.catalog.recoverPartitions(self.name)

    def _with_date(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            *self.schema, F.expr(self._date.expression).alias(self._date.name)
        )

    def _newest_content(self) -> str | None:
        versions = [
            f"{self._folder}/{name}"
            for name in files.list_dir(self.spark, self._folder)
        ]
        return max(
            (v for v in versions if files.exists(self.spark, f"{v}/_SUCCESS")),
            default=None,
        )

    def _new_content(self, rows: DataFrame | None) -> str:
        location = f"{self._folder}/{unique_name()}"
        if rows is not None:
            rebalanced_df = self._with_date(rows).hint("rebalance", self._date.name)
            rebalanced_df.write.partitionBy(self._date.name).parquet(location)
        files.touch(self.spark, f"{location}/_SUCCESS")
        return location


class NamedTable(WarehouseTable):
    """The table of a given ``table`` or ``schema.table`` name in Spark's catalog.

    One that exists is taken as it is, in any format, column order or partitioning. Others may have
    added to it, so its last id is looked up for each load. An absent one is made under ``folder``.
    A new content is first saved there too, and opening the table completes a stopped replacement.
    """

    def __init__(
        self, spark: SparkSession, name: str, schema: Schema, folder: str
    ) -> None:
        super().__init__(spark, name, schema, folder)
        self._folder = f"{folder}/named/{name}"

    def create_if_absent(self, rows: DataFrame | None = None) -> "NamedTable":
        if not self.spark.catalog.tableExists(self.name):
            if rows is not None and not files.exists(
                self.spark, f"{self._folder}/table/_SUCCESS"
            ):
                self._save_content(rows)
            if namespace := self.name.rpartition(".")[0]:
                self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace}")
            self.spark.sql(
                f"CREATE TABLE {self.name} ({ddl(self.schema)}) USING parquet LOCATION {{path}}",
                path=f"{self._folder}/table",
            )
        self._apply_saved_contents()
        return self

    def read(self) -> DataFrame:
        return self.spark.table(self.name).select(*self.schema)

    def append(self, rows: DataFrame) -> None:
        self._insert("INTO", rows)

    def replace(self, rows: DataFrame) -> None:
        if len(self.spark.table(self.name).columns) > len(self.schema):
            raise ValueError(
                f"{self.name} has further columns, which a replacement would lose"
            )
        self._save_content(rows)
        self._apply_saved_contents()

    def _save_content(self, rows: DataFrame) -> None:
        rows.select(*self.schema).write.parquet(
            f"{self._folder}/contents/{unique_name()}"
        )

    def _apply_saved_contents(self) -> None:
        for name in files.list_dir(self.spark, f"{self._folder}/contents"):
            staging_path = f"{self._folder}/contents/{name}"
            markers = files.list_dir(self.spark, staging_path)
            if "_SUCCESS" in markers and "_APPLIED" not in markers:
                self._insert("OVERWRITE", self.spark.read.parquet(staging_path))
                files.touch(self.spark, f"{staging_path}/_APPLIED")

    def _insert(self, mode: str, rows: DataFrame) -> None:
        columns = ", ".join(f"`{name}`" for name in self.schema)
        statement = (
            f"INSERT {mode} {self.name} ({columns}) SELECT {columns} FROM {{rows}}"
        )
        self.spark.sql(statement, rows=rows)


class DatabaseTable(WarehouseTable):
    """A table in a SQL database.

    Executors write to a staging table in parallel, and one transaction copies it to the target.
    If the database generates ``id``, appends omit that column to keep its sequence in sync.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: Schema,
        folder: str,
        database: Database,
    ) -> None:
        super().__init__(spark, name, schema, folder)
        self._database = database
        self._definition = ", ".join(
            f'"{c}" {_SQL_TYPES.get(t, t)}' for c, t in schema.items()
        )

    def create_if_absent(self, rows: DataFrame | None = None) -> "DatabaseTable":
        if not self._database.has_table(self.spark, self.name):
            create_sql = (
                f'CREATE TABLE {self.name} ({self._definition}, PRIMARY KEY ("id"))'
            )
            if rows is None:
                self._database.transact(self.spark, [create_sql])
            else:
                self._move_in(rows, first=[create_sql])
        return self

    def read(self) -> DataFrame:
        return self._database.read(self.spark, self.name, split_by="id")

    def last_id(self) -> int:
        _, max_id = self._database.extremes(self.spark, self.name, "id")
        return max_id or 0

    def append(self, rows: DataFrame) -> None:
        self._move_in(
            rows, keep_ids=not self._database.assigns(self.spark, self.name, "id")
        )

    def replace(self, rows: DataFrame) -> None:
        self._move_in(rows, first=[f"DELETE FROM {self.name}"])

    def _move_in(
        self, rows: DataFrame, first: Sequence[str] = (), keep_ids: bool = True
    ) -> None:
        staging = f"{self.name}_{uuid.uuid4().hex[:12]}"
        columns = ", ".join(
            f'"{name}"' for name in self.schema if keep_ids or name != "id"
        )
        # DISTINCT removes the duplicates left by a task that ran and committed twice.
        insert_sql = (
            f"INSERT INTO {self.name} ({columns}) "
            f'SELECT {columns} FROM (SELECT DISTINCT * FROM {staging}) staged ORDER BY "id"'
        )
        self._database.transact(
            self.spark, [f"CREATE TABLE {staging} ({self._definition})"]
        )
        try:
            self._database.insert(rows.select(*self.schema), staging)
            self._database.transact(self.spark, [*first, insert_sql])
        finally:
            self._database.transact(self.spark, [f"DROP TABLE {staging}"])
