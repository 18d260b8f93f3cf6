"""Jobs that write to the warehouse.

A table that does not exist yet is seeded from the input table of the same name.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barolake.operators.cleaning import DatasetSpec, clean, drop_null_keys
from barolake.operators.latest import deduplicate_with_counts, latest_per_key
from barolake.scratch import staged, store
from barolake.sources.warehouse import WarehouseTable
from barolake.weather.layers import latest_clean, open_warehouse
from barolake.weather.rules import CURRENT, HISTORY, WAREHOUSE_HISTORY
from barolake.weather.tables import read_table
from barolake.weather.workspace import BRONZE_HOUR_PARTITIONS, Workspace


def publish_current(
    spark: SparkSession, tables_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Append each location's latest cleaned conditions with serial IDs; return the full table."""
    bronze_df = read_table(spark, tables_dir, "bronze_current")
    return _publish(
        _open(spark, tables_dir, work, "warehouse_current"), bronze_df, CURRENT
    )


def publish_history(
    spark: SparkSession, tables_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Append each location's latest cleaned reading with serial IDs; return the full table."""
    bronze_df = read_table(spark, tables_dir, "bronze_history")
    return _publish(
        _open(spark, tables_dir, work, "warehouse_history"), bronze_df, HISTORY
    )


def load_missing_history(
    spark: SparkSession,
    tables_dir: str,
    work: Workspace | None = None,
    rehearse_restart: bool = True,
    n_commits: int = 2,
) -> DataFrame:
    """Backfill bronze readings missing from the warehouse and return the appended rows.

    Rows are loaded in ``n_commits`` equal batches. ``rehearse_restart`` simulates a restart: the
    job stops after the first batch and resumes from the committed state, with the same result.
    """
    bronze_df = read_table(spark, tables_dir, "bronze_history")
    table = _open(spark, tables_dir, work, "warehouse_history")
    last_id = table.last_id()
    if rehearse_restart:
        next(load_missing(table, bronze_df, n_commits), None)
    for _ in load_missing(table, bronze_df, n_commits):
        pass
    appended_df = table.read().filter(F.col("id") > last_id)
    return appended_df.select(
        *dict.fromkeys([*WAREHOUSE_HISTORY.identity, *table.schema])
    )


def load_missing(
    table: WarehouseTable, bronze_df: DataFrame, n_commits: int
) -> Iterator[int]:
    """Append the readings missing from ``table``, oldest first, yielding after each commit."""
    hour_key = WAREHOUSE_HISTORY.identity
    cleaned_df = clean(
        drop_null_keys(bronze_df, BRONZE_HOUR_PARTITIONS),
        WAREHOUSE_HISTORY,
        ["landing_id"],
    )
    readings_df = latest_per_key(cleaned_df, hour_key, ["landing_id"]).drop(
        "landing_id"
    )
    with staged(table.lacks(readings_df, hour_key)) as missing_df:
        yield from table.load_in_parts(
            missing_df, [*HISTORY.recency, HISTORY.key], n_commits
        )


def dedupe_warehouse_history(
    spark: SparkSession, tables_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Remove duplicates appended by reruns and return the remaining rows with occurrence counts."""
    table = _open(spark, tables_dir, work, "warehouse_history")
    deduplicated_df = store(deduplicate_with_counts(table.read(), "id")).rows
    table.replace(deduplicated_df)
    return table.read().join(deduplicated_df.select("id", "n_copies"), "id", "left")


def _open(
    spark: SparkSession, tables_dir: str, work: Workspace | None, table_name: str
) -> WarehouseTable:
    return open_warehouse(work or Workspace.fresh(spark), tables_dir, table_name)


def _publish(
    table: WarehouseTable, bronze_df: DataFrame, spec: DatasetSpec
) -> DataFrame:
    with staged(latest_clean(bronze_df, spec)) as latest_df:
        table.load(latest_df, order=[spec.key])
    return table.read()
