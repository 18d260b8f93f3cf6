"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates the lineage, survives executor loss and has a known size.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barolake import files

BROADCAST_LIMIT_BYTES = 64 * 2**20

_BYTES_PER_CELL = 8


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, made ready for ``DataFrame.checkpoint``.

    Where that is unset, a folder in Spark's warehouse is taken, provided that executors share it.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        checkpoint_dir = files.qualify_path(
            spark, f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
        )
        if checkpoint_dir.startswith("file:") and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def unique_name() -> str:
    """Generate a unique directory name that sorts by creation time."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory without creating it."""
    return f"{ensure_checkpoint_dir(spark)}/barolake-{unique_name()}"


@dataclass(frozen=True)
class Stored:
    """A DataFrame materialized in the checkpoint directory.

    ``measure`` returns its estimated size in bytes. ``free`` deletes the files, so call it only
    when nothing else will read them.
    """

    rows: DataFrame
    measure: Callable[[], int]
    free: Callable[[], None]

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.measure() <= BROADCAST_LIMIT_BYTES

    @property
    def broadcasts_per_task(self) -> int:
        """The number of joins with this table that one task can fit within the broadcast limit."""
        return BROADCAST_LIMIT_BYTES // max(1, self.measure())

    def renamed(self, names: Mapping[str, str]) -> "Stored":
        """Return the same table with its columns renamed according to ``names``."""
        return replace(
            self, rows=self.rows.toDF(*(names.get(c, c) for c in self.rows.columns))
        )


def store(rows: DataFrame, partition_by: Sequence[str] = ()) -> Stored:
    """Materialize ``rows`` as Parquet and read them back. Files remain until ``free`` is called."""
    spark = rows.sparkSession
    scratch_path = new_scratch_path(spark)

    def delete_files() -> None:
        fs, hadoop_path = files.get_fs_and_path(spark, scratch_path)
        fs.delete(hadoop_path, True)

    try:
        rows.write.partitionBy(*partition_by).parquet(scratch_path)
    except BaseException:
        delete_files()
        raise
    written_df = spark.read.schema(rows.schema).parquet(scratch_path)
    if partition_by:
        written_df = written_df.select(*rows.columns)
    return Stored(
        written_df,
        cache(lambda: _estimate_size_in_memory(written_df, scratch_path)),
        delete_files,
    )


@contextmanager
def temporary_tables() -> Iterator[Callable[..., Stored]]:
    """Yield a :func:`store` wrapper whose tables are deleted when the ``with`` block exits."""
    with ExitStack() as cleanup:

        def store_temp(rows: DataFrame, partition_by: Sequence[str] = ()) -> Stored:
            table = store(rows, partition_by)
            cleanup.callback(table.free)
            return table

        yield store_temp


@contextmanager
def staged(rows: DataFrame, partition_by: Sequence[str] = ()) -> Iterator[DataFrame]:
    """Materialize ``rows`` for use inside a ``with`` block and delete the files on exit."""
    with temporary_tables() as store_temp:
        yield store_temp(rows, partition_by).rows


def _estimate_size_in_memory(rows: DataFrame, path: str) -> int:
    """Estimate the in-memory size of ``rows`` in bytes.

    Small files can decompress to any size, so their rows are scanned. If the size on disk already
    exceeds the broadcast limit, it is returned without a scan.
    """
    disk_size = files.size_in_bytes(rows.sparkSession, path)
    if disk_size > BROADCAST_LIMIT_BYTES:
        return disk_size
    variable_length_sizes = [
        F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0))
        for name, data_type in rows.dtypes
        if data_type.startswith(
            ("string", "binary", "variant", "array", "map", "struct")
        )
    ]
    row_size = sum(
        variable_length_sizes, F.lit(_BYTES_PER_CELL * (len(rows.columns) + 1))
    )
    return rows.agg(F.sum(row_size)).first()[0] or 0
