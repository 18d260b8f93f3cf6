"""Readings: the bronze history deduplicated to one row per location and timestamp.

Deduplication also mitigates skew from hot location keys. A location keeps one row per timestamp
no matter how often it was ingested, and rows are partially reduced before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barolake.functions.clock import truncate_to_hour
from barolake.operators.cleaning import cast_columns, drop_null_keys
from barolake.operators.latest import latest_per_key
from barolake.weather.tables import MEASURE_COLUMNS, MEASURES, read_table

READING_KEY = ("location_name", "hour_time")


def latest_readings(history_df: DataFrame, *columns: str) -> DataFrame:
    """Return the key and ``columns`` of the last ingested row per non-null location and time."""
    required_columns = dict.fromkeys([*READING_KEY, *columns, "landing_id"])
    valid_df = drop_null_keys(history_df, READING_KEY).select(*required_columns)
    return latest_per_key(valid_df, READING_KEY, ["landing_id"]).select(
        *READING_KEY, *columns
    )


def read_readings(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Return deduplicated readings from the bronze history table."""
    return latest_readings(read_table(spark, tables_dir, "bronze_history"), *columns)


def read_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the four measures for each reading, replacing NaN with null."""
    return cast_columns(read_readings(spark, tables_dir, *MEASURES), MEASURE_COLUMNS)


def read_clock_hours(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Return one reading per location and hour, with ``hour_time`` truncated to the hour."""
    history_df = read_table(spark, tables_dir, "bronze_history")
    truncated_df = history_df.withColumn(
        "hour_time", truncate_to_hour(F.col("hour_time"))
    )
    return latest_readings(truncated_df, *columns)
