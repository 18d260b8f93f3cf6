"""Export observations in the formats required by downstream systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barolake.functions.clock import format_date, format_time, parse_time
from barolake.operators.cleaning import select_and_rename
from barolake.operators.joins import union_with_source
from barolake.operators.numbering import number_rows
from barolake.weather.tables import MEASURES, read_table
from barolake.weather.workspace import Workspace

# Column mapping (output column -> source column) for each table in the observations union.
_OBSERVATION_SOURCES = {
    "source_observations": {
        "source_id": "id",
        "location_name": "location_name",
        "observed_at": "updated_at",
        "temp_c": "temperature",
        "humidity": "humidity",
        "condition_text": "condition_text",
    },
    "bronze_current": {
        "source_id": "landing_id",
        "location_name": "location_name",
        "region_name": "location_region",
        "observed_at": "current_last_updated",
        **{name: f"current_{name}" for name in (*MEASURES, "condition_text")},
    },
    "reading_updates": {
        "source_id": "update_id",
        "observed_at": "hour_time",
        **{name: name for name in ("location_name", *MEASURES, "wind_kph")},
    },
}


def export_sorted_snapshots(
    spark: SparkSession, tables_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Export all snapshots to Parquet, globally sorted by location and time in filename order."""
    output_dir = (work or Workspace.fresh(spark)).new_edition("exports/snapshots")
    snapshots = read_table(spark, tables_dir, "bronze_current").select(
        "location_name",
        parse_time(F.col("location_localtime")).alias("local_time"),
        "landing_id",
        "current_condition_text",
    )
    order_by = ["location_name", "local_time", "landing_id"]
    export = number_rows(snapshots, order_by, "sort_pos").select(
        "sort_pos",
        "landing_id",
        "location_name",
        format_time(F.col("local_time")).alias("time_text"),
        format_date(F.col("local_time")).alias("date_text"),
        F.col("current_condition_text").alias("condition_text"),
    )
    export.write.parquet(output_dir)
    return spark.read.schema(export.schema).parquet(output_dir)


def union_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union legacy SQL observations, snapshots and updates by column name."""
    aligned = {
        table: select_and_rename(read_table(spark, tables_dir, table), column_mapping)
        for table, column_mapping in _OBSERVATION_SOURCES.items()
    }
    return union_with_source(aligned, label="source_table").select(
        "source_table",
        "source_id",
        "location_name",
        "region_name",
        "observed_at",
        *MEASURES,
        "wind_kph",
        "condition_text",
    )
