"""Jobs for the latest cleaned record per location, plus the less strict legacy load rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barolake.operators.cleaning import clean_batches_with_null_keys
from barolake.operators.latest import latest_per_key
from barolake.weather.layers import (
    latest_clean,
    write_silver_current,
    write_silver_history,
)
from barolake.weather.rules import CURRENT, HISTORY
from barolake.weather.tables import MEASURES, read_table
from barolake.weather.workspace import BRONZE_HOUR_PARTITIONS, Workspace


def build_silver_current(
    spark: SparkSession, tables_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Clean the bronze snapshots and write the latest conditions for each location."""
    latest_df = latest_clean(read_table(spark, tables_dir, "bronze_current"), CURRENT)
    return write_silver_current(work or Workspace.fresh(spark), latest_df)


def build_silver_history(
    spark: SparkSession, tables_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Clean the bronze history and write the latest reading for each location."""
    latest_df = latest_clean(read_table(spark, tables_dir, "bronze_history"), HISTORY)
    return write_silver_history(work or Workspace.fresh(spark), latest_df)


def clean_nulls_in_affected_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop and fill nulls only in runs that ingested a snapshot with a null location."""
    double_precision_spec = CURRENT.retyped(
        {"latitude": "double", "longitude": "double"}
    )
    snapshots_df = read_table(spark, tables_dir, "bronze_current")
    return clean_batches_with_null_keys(
        snapshots_df, double_precision_spec, batch="run_utc", keep=["landing_id"]
    )


def latest_by_date_nulls_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the last ingested row for each location's latest date, treating null as latest."""
    history_df = read_table(spark, tables_dir, "bronze_history").select(
        "landing_id", "location_name", *BRONZE_HOUR_PARTITIONS, *MEASURES
    )
    order_by = [F.col("update_date").isNull(), "update_date", "landing_id"]
    return latest_per_key(history_df, ["location_name"], order_by)
