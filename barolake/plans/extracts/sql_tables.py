"""Full and incremental extracts of SQL tables, and the watermarks that drive them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barolake.functions.clock import truncate_to_hour, to_epoch_micros, time_literal
from barolake.operators.cleaning import drop_null_keys
from barolake.operators.joins import lookup_join, union_by_name
from barolake.scratch import staged, store
from barolake.sources.lake import by_date
from barolake.sources.marks import filter_after_watermark
from barolake.sources.sql import ParquetDump, TableSource, extract, find_table
from barolake.weather.layers import open_watermarks
from barolake.weather.tables import read_table
from barolake.weather.workspace import Workspace

INCREMENTAL_COLUMNS = {
    "source_observations": "updated_at",
    "bronze_current": "current_last_updated",
    "bronze_history": "hour_time",
    "warehouse_current": "local_time",
    "reading_updates": "hour_time",
}


def extract_table_full(
    spark: SparkSession,
    tables_dir: str,
    source: TableSource | None = None,
    table: str = "source_observations",
) -> DataFrame:
    """Extract all rows of a table's cataloged columns from ``source`` (default: ``tables_dir``)."""
    catalog_entry = find_table(read_table(spark, tables_dir, "source_catalog"), table)
    return extract(spark, source or ParquetDump(tables_dir), catalog_entry)


def extract_table_incremental(
    spark: SparkSession,
    tables_dir: str,
    work: Workspace | None = None,
    source: TableSource | None = None,
    table: str = "source_observations",
) -> DataFrame:
    """Land the rows newer than the table's watermark and return them with the new watermark.

    The source is read once, so the watermark matches the landed rows even if the table changes.
    """
    work = work or Workspace.fresh(spark)
    source_df = extract_table_full(spark, tables_dir, source, table)
    watermarks = open_watermarks(work, tables_dir)
    old_watermark = watermarks.get(table)
    landing_table = work.table(
        f"bronze/{table}",
        {**dict(source_df.dtypes), "after_tick": "bigint"},
        ["after_tick", by_date(old_watermark.column)],
    )
    # Each increment is partitioned by its starting watermark, so a rerun overwrites it.
    increment_id = to_epoch_micros(time_literal(old_watermark.value))
    with staged(
        filter_after_watermark(source_df, old_watermark).withColumn(
            "after_tick", increment_id
        )
    ) as increment_df:
        new_watermark = watermarks.land_increment(
            old_watermark,
            increment_df,
            old_watermark.column,
            landing_table.replace_partitions,
        )
    landed_df = landing_table.read().filter(F.col("after_tick") == increment_id)
    return landed_df.select(
        *source_df.columns, time_literal(new_watermark.value).alias("new_mark")
    )


def advance_watermarks(
    spark: SparkSession,
    tables_dir: str,
    work: Workspace | None = None,
    time_columns: Mapping[str, str] = INCREMENTAL_COLUMNS,
) -> DataFrame:
    """Count each dataset's new rows and advance its watermark to their latest timestamp."""
    work = work or Workspace.fresh(spark)
    watermarks = open_watermarks(work, tables_dir)
    watermarks_df = watermarks.read().filter(F.col("dataset").isin(*time_columns))
    old_watermarks = {row.dataset: row.mark_value for row in watermarks_df.collect()}
    proposed_df = union_by_name(
        read_table(spark, tables_dir, dataset).agg(
            F.lit(dataset).alias("dataset"),
            F.max(column).alias("proposed_mark"),
            F.count_if(F.col(column) > time_literal(old_watermarks.get(dataset))).alias(
                "n_new"
            ),
        )
        for dataset, column in time_columns.items()
    )
    has_new = (F.col("n_new") > 0).alias("has_new")
    return watermarks.advance_all(proposed_df).select(
        "dataset", "old_mark", "proposed_mark", "n_new", has_new, "outcome", "new_mark"
    )


def find_rows_skipped_by_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find rows an hourly extract never loads: their time is null or not after the watermark."""
    observations_df = read_table(spark, tables_dir, "source_observations")
    batched_df = drop_null_keys(observations_df, ["requested_at"]).select(
        "id",
        "location_name",
        "updated_at",
        truncate_to_hour(F.col("requested_at")).alias("batch_hour"),
    )
    # This unpartitioned window runs over one row per clock hour, not over all observations.
    earlier_batches = Window.orderBy("batch_hour").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks_df = (
        batched_df.groupBy("batch_hour")
        .agg(F.max("updated_at").alias("newest"))
        .select("batch_hour", F.max("newest").over(earlier_batches).alias("mark_met"))
    )
    updated_at = F.col("updated_at")
    watermark = F.col("mark_met")
    reason = (
        F.when(updated_at.isNull(), "null_time")
        .when(updated_at == watermark, "at_mark")
        .when(updated_at < watermark, "before_mark")
    )
    classified_df = lookup_join(
        batched_df, store(watermarks_df), ["batch_hour"]
    ).withColumn("reason", reason)
    return classified_df.filter(F.col("reason").isNotNull())
