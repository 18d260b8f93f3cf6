"""Tables that are updated incrementally from streams of bronze rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barolake.functions.clock import HOUR, to_date, truncate_to_hour, add_hours
from barolake.operators.cleaning import drop_null_keys
from barolake.schema import empty_table
from barolake.sources.lake import LakeTable, by_date, by_hour
from barolake.streaming.runner import process_available_batches
from barolake.weather.rules import is_wet, plausible_or_null
from barolake.weather.workspace import Workspace

WINDOW_HOURS = 3

_REGION = ("country_name", "region_name")


def append_new_observations(work: Workspace, snapshots: DataFrame) -> LakeTable:
    """Append observations, deduplicating repeat polls or deliveries by location and update time."""
    dedup_keys = ["location_name", "current_last_updated"]
    df = drop_null_keys(snapshots, dedup_keys).select(
        *dedup_keys,
        "landing_id",
        F.col("current_temp_c").alias("temp_c"),
        F.col("current_condition_text").alias("condition_text"),
    )
    table = work.table(
        "silver/observations", dict(df.dtypes), [by_date("current_last_updated")]
    )
    checkpoint = work.path("checkpoints/observations")
    process_available_batches(
        df, checkpoint, lambda batch_df: table.append_missing(batch_df, dedup_keys)
    )
    return table


def keep_region_windows(work: Workspace, hours: DataFrame) -> LakeTable:
    """Maintain three-hour sliding window aggregates per region, updating them for late data.

    Each batch reads only the stored rows for its hours and the hourly totals for affected dates.
    """
    df = drop_null_keys(
        hours, ["hour_time", "location_country", "location_region"]
    ).select(
        "landing_id",
        F.col("location_country").alias("country_name"),
        F.col("location_region").alias("region_name"),
        truncate_to_hour(F.col("hour_time")).alias("hour"),
        plausible_or_null("temp_c").alias("temp_c"),
        is_wet().alias("is_wet"),
    )
    state = work.table("state/region_rows", dict(df.dtypes), by_hour("hour"))
    empty_totals_df = hourly_totals(empty_table(work.spark, state.schema))
    totals = work.table(
        "state/region_hours", dict(empty_totals_df.dtypes), [by_date("hour")]
    )
    window_schema = dict(aggregate_sliding_windows(empty_totals_df).dtypes)
    windows = work.table(
        "reports/region_windows", window_schema, [by_date("window_start")]
    )

    def process_batch(batch_df: DataFrame) -> None:
        state.append_missing(batch_df, ["landing_id"])
        totals.replace_keys(hourly_totals(state.read_partitions_of(batch_df)), ["hour"])
        start_date = to_date(F.col("window_start"))
        affected_windows_df = _explode_windows(batch_df.select("hour").distinct())
        days_df = affected_windows_df.select(start_date.alias("day")).distinct()
        # Read the next day too, since the last windows of a day cross midnight.
        hourly_df = totals.read_partitions_of(
            days_df.selectExpr("explode(array(day, day + 1)) AS hour")
        )
        aggregates_df = aggregate_sliding_windows(hourly_df).withColumn(
            "day", start_date
        )
        windows.replace_partitions(aggregates_df.join(days_df, "day", "left_semi"))

    process_available_batches(
        df, work.path("checkpoints/region_windows"), process_batch
    )
    return windows


def hourly_totals(df: DataFrame) -> DataFrame:
    """Compute partial aggregates per region and hour, which can be rolled up into any window."""
    return df.groupBy(*_REGION, "hour").agg(
        F.count("*").alias("n_rows"),
        F.count_if("is_wet").alias("n_wet"),
        F.count("temp_c").alias("n_temps"),
        F.sum("temp_c").alias("sum_temp_c"),
        F.max("temp_c").alias("max_temp_c"),
    )


def aggregate_sliding_windows(hourly_df: DataFrame) -> DataFrame:
    """Roll up the output of :func:`hourly_totals` by region and sliding window."""
    window_end = (F.col("window_start") + WINDOW_HOURS * HOUR).alias("window_end")
    return (
        _explode_windows(hourly_df)
        .groupBy(*_REGION, "window_start", window_end)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_wet").alias("n_wet"),
            F.try_divide(F.sum("sum_temp_c"), F.sum("n_temps")).alias("mean_temp_c"),
            F.max("max_temp_c").alias("max_temp_c"),
        )
    )


def _explode_windows(df: DataFrame) -> DataFrame:
    starts = [
        add_hours(F.col("hour"), F.lit(-offset)) for offset in range(WINDOW_HOURS)
    ]
    return df.withColumn("window_start", F.explode(F.array(*starts)))
