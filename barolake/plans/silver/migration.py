"""Migrate legacy SQL observations to the silver history schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barolake.functions.clock import to_date
from barolake.operators.cleaning import clean, fill_defaults
from barolake.operators.latest import latest_per_key
from barolake.weather.rules import HISTORY, DEFAULT_DATE
from barolake.weather.tables import read_table
from barolake.weather.workspace import SILVER_HOUR_PARTITIONS, Workspace


def migrate_source_to_history(
    spark: SparkSession, tables_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Apply the history cleaning rules and write the latest observation per location and hour."""
    observations_df = read_table(spark, tables_dir, "source_observations")
    null_double = F.lit(None).cast("double")
    mapped_df = fill_defaults(
        observations_df, {"updated_at": DEFAULT_DATE}
    ).withColumns(
        {
            "source_id": F.col("id"),
            "update_date": to_date(F.col("updated_at")),
            "update_hour": F.hour("updated_at"),
            "temp_c": F.col("temperature"),
            "pressure_mb": null_double,
            "precip_mm": null_double,
        }
    )
    order_by = ["updated_at", "source_id"]
    hour_key = ["location_name", *SILVER_HOUR_PARTITIONS]
    silver_table = (work or Workspace.fresh(spark)).table(
        "silver/migrated_history",
        {**HISTORY.schema, "source_id": "bigint"},
        SILVER_HOUR_PARTITIONS,
    )
    silver_table.replace_partitions(
        latest_per_key(clean(mapped_df, HISTORY, order_by), hour_key, order_by)
    )
    return silver_table.read()
