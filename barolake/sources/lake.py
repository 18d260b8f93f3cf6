"""Partitioned Parquet tables with an explicit schema. Each table supports one writer at a time."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from barolake import files
from barolake.operators.latest import latest_per_key
from barolake.operators.merging import replace_groups, select_rows_to_insert
from barolake.schema import Schema, ddl, empty_table
from barolake.scratch import store, unique_name
from barolake.session import run_concurrently

DEFAULT_BUCKETS = 16

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_FULL_TABLE_SUFFIX = "-whole"
_JOURNAL = "_journal"


class IncompleteWriteError(RuntimeError):
    """A table write is in progress or was interrupted, so rows may be missing."""


@dataclass(frozen=True)
class PartitionLevel:
    """A date or integer column, defined by a SQL expression, for partitioning or data skipping."""

    name: str
    data_type: str
    expression: str


@dataclass(frozen=True)
class View:
    """A view over lake tables, recomputed on every read."""

    read: Callable[[], DataFrame]


def by_date(time_column: str) -> PartitionLevel:
    """Return a partition level for the date of a timestamp column."""
    return PartitionLevel(f"{time_column}_date", "date", f"CAST({time_column} AS date)")


def by_hour(time_column: str) -> list[PartitionLevel]:
    """Return nested date and hour partition levels for a timestamp column."""
    return [
        by_date(time_column),
        PartitionLevel(f"{time_column}_hour", "int", f"hour({time_column})"),
    ]


def by_bucket(column: str, n_buckets: int = DEFAULT_BUCKETS) -> PartitionLevel:
    """Return a partition level that hashes a column into a fixed number of buckets.

    Strings make poor partition values: they can be empty, too long or look numeric, and their
    cardinality is unbounded. Bucketing keeps the value in the data files, so it round-trips intact.
    """
    return PartitionLevel(
        f"bucket_of_{n_buckets}", "int", f"int(pmod(xxhash64({column}), {n_buckets}))"
    )


def require_complete(spark: SparkSession, path: str) -> None:
    """Raise :class:`IncompleteWriteError` if the table is only partially written."""
    if _is_partially_seeded(spark, path) or _pending_journal_entries(spark, path):
        raise IncompleteWriteError(
            f"{path} is half written; run the job that writes it again"
        )


def _is_partially_seeded(spark: SparkSession, path: str) -> bool:
    return files.exists(spark, f"{path}/_SEEDING") and not files.exists(
        spark, f"{path}/_SEEDED"
    )


def _has_success_marker(spark: SparkSession, path: str) -> bool:
    return files.exists(spark, f"{path}/_SUCCESS")


def _pending_journal_entries(spark: SparkSession, path: str) -> list[str]:
    entries = [
        f"{path}/{_JOURNAL}/{name}"
        for name in files.list_dir(spark, f"{path}/{_JOURNAL}")
    ]
    staged = [entry for entry in entries if _has_success_marker(spark, f"{entry}/rows")]
    return [entry for entry in staged if not files.exists(spark, f"{entry}/_APPLIED")]


class LakeTable:
    """A Parquet table that is updated at partition granularity.

    ``partition_by`` takes date or integer column names, or derived partition levels. ``skip_by``
    columns are stored in the data files so that filters on them can skip row groups, which Spark
    does not do for filters on a ``timestamp_ntz``.

    Spark overwrites a partition by deleting it and moving the new one in, so replacement rows are
    first staged in a journal under the table directory. After an interrupted rewrite, reads fail
    until the next write completes it. A table written with a different partition layout, such as
    a different bucket count, is repartitioned on the next write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_by: Sequence[str | PartitionLevel] = (),
        skip_by: Sequence[PartitionLevel] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._levels = [
            PartitionLevel(p, schema[p], p) if isinstance(p, str) else p
            for p in partition_by
        ]
        self._level_names = [level.name for level in self._levels]
        self._derived = [*skip_by, *self._levels]
        for level in self._levels:
            if not level.data_type.endswith(("date", "int")):
                raise ValueError(
                    f"{level.name} cannot name folders; use by_bucket or by_date"
                )

    def read(self, where: Column | None = None) -> DataFrame:
        """Read the table with its declared schema. A missing directory reads as an empty table.

        ``where`` may also reference derived columns to prune partitions or skip row groups.
        """
        require_complete(self.spark, self.path)
        return self._read_folders([] if self._is_new() else [self.path], where)

    def read_since(self, start_date: date) -> DataFrame:
        """Read the partitions on or after ``start_date``, without listing files in the others."""
        require_complete(self.spark, self.path)
        date_column = self._level_names[0]
        date_dirs = [
            name
            for name in self._visible(self.path)
            if not name.endswith(_NULL_PARTITION)
        ]
        return self._read_folders(
            [
                f"{self.path}/{n}"
                for n in date_dirs
                if n >= f"{date_column}={start_date}"
            ]
        )

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the existing partitions that ``df`` maps to, without listing files in the others."""
        require_complete(self.spark, self.path)
        return self._read_folders(self._stored_folders_of(df))

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast to the table schema, dropping extra columns and filling missing ones with null."""
        quoted_columns = {name: f"`{name}`" for name in df.columns}
        casts = [
            f"CAST({quoted_columns.get(c, 'NULL')} AS {t}) AS `{c}`"
            for c, t in self.schema.items()
        ]
        return df.selectExpr(*casts)

    def create_if_absent(self, df: DataFrame) -> "LakeTable":
        """Seed the table with ``df`` unless a previous write has completed."""
        self.recover()
        is_populated = not self._is_new() and _has_success_marker(self.spark, self.path)
        if not is_populated or _is_partially_seeded(self.spark, self.path):
            files.touch(self.spark, f"{self.path}/_SEEDING")
            self._overwrite(df)
            files.touch(self.spark, f"{self.path}/_SEEDED")
        return self

    def append(self, df: DataFrame) -> None:
        """Append a batch. Batches span few dates, so date-only partitioning skips the shuffle."""
        self._prepare()
        has_non_date_level = any(level.data_type != "date" for level in self._levels)
        self._writer(df, rebalance=has_non_date_level).mode("append").parquet(self.path)

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append one row for each new key. A key must always map to the same partition.

        ``df`` is evaluated twice; stage it first if it is expensive to compute.
        """
        self.append(self.missing(df, keys))

    def missing(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows that :meth:`append_missing` would append."""
        self._prepare()
        df = self.conform(df)
        return select_rows_to_insert(
            df, self._read_folders(self._stored_folders_of(df)), keys
        )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions that ``df`` maps to."""
        self.merge(self.conform(df), lambda existing, updates: updates)

    def merge(
        self, updates: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions affected by ``updates`` as ``merge_fn(existing, updates)``."""
        self._prepare()
        if self._is_new():
            self._overwrite(merge_fn(self.read(), updates))
            return
        updates = updates.persist()
        try:
            partition_paths = self._stored_folders_of(updates)
            write = (
                self._overwrite_through_journal if partition_paths else self._overwrite
            )
            write(merge_fn(self._read_folders(partition_paths), updates))
        finally:
            updates.unpersist()

    def replace_keys(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Replace all existing rows for each key in ``df``, leaving other keys unchanged."""
        self._prepare()
        if self._is_new():
            self._overwrite(df)
        else:
            self.merge(
                self.conform(df),
                lambda existing, updates: replace_groups(existing, updates, keys),
            )

    def upsert_latest(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> None:
        """Upsert ``df``, keeping the latest existing or incoming row per key by ``order_by``."""
        self.merge(
            self.conform(df),
            lambda existing, updates: latest_per_key(
                existing.unionByName(updates), keys, order_by
            ),
        )

    def remove_keys(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Delete the keys in ``df`` from the partitions it maps to. ``df`` is evaluated twice."""
        if any(map(self._visible, self._foreign_folders())):
            # Materialize first: the input may read from files that are about to be repartitioned.
            df = store(df).rows
        self._prepare()
        if partition_paths := self._stored_folders_of(df):
            remaining_df = self._read_folders(partition_paths).join(
                df.select(*keys), list(keys), "left_anti"
            )
            self._overwrite_through_journal(remaining_df, may_empty=partition_paths)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Overwrite the entire table with the result of applying ``transform`` to it."""
        self.recover()
        self._overwrite_through_journal(transform(self.read()), _FULL_TABLE_SUFFIX)

    def recover(self) -> None:
        """Replay the journal to complete an interrupted rewrite. Runs before every write."""
        for entry_path in _pending_journal_entries(self.spark, self.path):
            self._apply(entry_path)

    def _prepare(self) -> None:
        self.recover()
        require_complete(self.spark, self.path)
        if self._levels and any(map(self._visible, self._foreign_folders())):
            self.rewrite(lambda df: df)

    def _overwrite_through_journal(
        self, df: DataFrame, suffix: str = "", may_empty: Sequence[str] = ()
    ) -> None:
        """Stage ``df`` in an unpartitioned journal entry, then apply it to the table's partitions.

        A partitioned write sorts the rows in each task. Staging unpartitioned means the sort runs
        only once, after a rebalance, which bounds task size; splits of compressed files do not.
        """
        self._require_partitions()
        entry_path = f"{self.path}/{_JOURNAL}/{unique_name()}{suffix}"
        for partition_path in may_empty:
            files.touch(
                self.spark,
                f"{entry_path}/scope{partition_path.removeprefix(self.path)}",
            )
        self.conform(df).write.parquet(f"{entry_path}/rows")
        files.touch(self.spark, f"{entry_path}/rows/_SUCCESS")
        self._apply(entry_path)
        fs, hadoop_path = files.get_fs_and_path(self.spark, entry_path)
        fs.delete(hadoop_path, True)

    def _apply(self, entry_path: str) -> None:
        staged_path = f"{entry_path}/rows"
        is_full_rewrite = entry_path.endswith(_FULL_TABLE_SUFFIX)
        scope = self._partitions_in(
            self.path if is_full_rewrite else f"{entry_path}/scope"
        )
        old_files = files.list_data_files(self.spark, self.path) if scope else set()
        self._overwrite(self._read_folders([staged_path], base=staged_path))
        # File names are unique per write, so a partition that still has old files received no rows.
        unchanged_files = (
            old_files & files.list_data_files(self.spark, self.path)
            if old_files
            else set()
        )
        unchanged_partitions = {f"/{file.parent}" for file in unchanged_files}
        stale_paths = [
            self.path + partition
            for partition in scope
            if partition in unchanged_partitions
        ]
        stale_paths += self._foreign_folders() if is_full_rewrite else []
        run_concurrently(
            self.spark,
            *(partial(self._overwrite_with_nothing, path) for path in stale_paths),
        )
        files.touch(self.spark, f"{entry_path}/_APPLIED")

    def _overwrite(self, df: DataFrame) -> None:
        self._require_partitions()
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)
        files.touch(self.spark, f"{self.path}/_SUCCESS")

    def _overwrite_with_nothing(self, partition_path: str) -> None:
        writer = self._writer(empty_table(self.spark, self.schema), rebalance=False)
        writer.option("partitionOverwriteMode", "static").mode("overwrite").parquet(
            partition_path
        )

    def _require_partitions(self) -> None:
        if not self._levels:
            raise ValueError(
                f"{self.path} has no partitions to replace; append to it instead"
            )

    def _writer(self, df: DataFrame, rebalance: bool = True) -> DataFrameWriter:
        derived_columns = {
            level.name: F.expr(level.expression) for level in self._derived
        }
        output_df = self.conform(df).withColumns(derived_columns)
        if rebalance:
            # Write one file per small partition and split large partitions across tasks.
            output_df = output_df.hint("rebalance", *self._level_names)
        return output_df.write.partitionBy(*self._level_names)

    def _read_folders(
        self, paths: Sequence[str], where: Column | None = None, base: str | None = None
    ) -> DataFrame:
        if not paths:
            return empty_table(self.spark, self.schema)
        storage_schema = {
            **self.schema,
            **{level.name: level.data_type for level in self._derived},
        }
        reader = self.spark.read.schema(ddl(storage_schema)).option(
            "basePath", base or self.path
        )
        df = reader.parquet(*paths)
        return (df if where is None else df.filter(where)).select(*self.schema)

    def _stored_folders_of(self, df: DataFrame) -> list[str]:
        if self._is_new():
            return []
        return [path for path in self._folders_of(df) if files.exists(self.spark, path)]

    def _folders_of(self, df: DataFrame) -> list[str]:
        """Return the partition paths that ``df`` maps to. Collects one row per partition."""
        if not self._levels:
            return [self.path]
        values_df = df.selectExpr(
            *(f"{level.expression} AS {level.name}" for level in self._levels)
        )
        segment_exprs = [
            f"'{n}=' || coalesce(string({n}), '{_NULL_PARTITION}')"
            for n in self._level_names
        ]
        partitions = values_df.distinct().selectExpr(*segment_exprs).collect()
        return ["/".join([self.path, *row]) for row in partitions]

    def _partitions_in(self, root: str) -> list[str]:
        """List the partitions under ``root`` as path suffixes."""
        partitions = [""]
        for name in self._level_names:
            partitions = [
                f"{parent}/{child}"
                for parent in partitions
                for child in files.list_dir(self.spark, root + parent)
                if child.startswith(f"{name}=")
            ]
        return partitions

    def _foreign_folders(self) -> list[str]:
        """List the partition paths written with a different top-level partition column."""
        names = [name for name in self._visible(self.path) if "=" in name]
        return [
            f"{self.path}/{n}"
            for n in names
            if not n.startswith(f"{self._level_names[0]}=")
        ]

    def _visible(self, directory: str) -> list[str]:
        return [
            name
            for name in files.list_dir(self.spark, directory)
            if name[0] not in "_."
        ]

    def _is_new(self) -> bool:
        return not self._visible(self.path)
