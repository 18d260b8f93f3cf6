"""Detect and interpolate missing hours in each location's history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barolake.functions.clock import HOUR, to_date, add_hours, floor_div_interval
from barolake.operators.cleaning import drop_null_keys
from barolake.operators.series import find_hourly_gaps, with_window_columns
from barolake.weather.readings import READING_KEY, read_clock_hours
from barolake.weather.rules import is_plausible
from barolake.weather.tables import read_table


def history_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each range of missing hours and the number of dates to re-fetch to backfill it."""
    history = drop_null_keys(
        read_table(spark, tables_dir, "bronze_history"), READING_KEY
    )
    start, end = F.col("gap_start"), F.col("gap_end")
    return find_hourly_gaps(history, ["location_name"], "hour_time").withColumns(
        {
            "n_hours": _hours_between(start, end) + 1,
            "n_dates": (F.datediff(to_date(end), to_date(start)) + 1).cast("bigint"),
        }
    )


def interpolate_temperature(
    spark: SparkSession, tables_dir: str, max_gap_hours: int = 6
) -> DataFrame:
    """Return valid temperatures, linearly interpolating gaps of up to ``max_gap_hours``."""
    time, temp = F.col("hour_time"), F.col("temp_c")
    valid_readings = read_clock_hours(spark, tables_dir, "temp_c").filter(
        is_plausible("temp_c")
    )
    with_next = with_window_columns(
        valid_readings,
        ["location_name"],
        "hour_time",
        lambda window: {"next": F.lead(F.struct(time, temp)).over(window)},
        ahead=(max_gap_hours + 1) * HOUR,
    )
    hours_to_next = _hours_between(time, F.col("next.hour_time"))
    step, n_steps = F.col("step"), F.col("n_steps")
    interpolated_temp = temp + (F.col("next.temp_c") - temp) * step / n_steps
    return (
        with_next.withColumn(
            "n_steps",
            F.when(hours_to_next <= max_gap_hours + 1, hours_to_next).otherwise(1),
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), n_steps - 1)))
        .select(
            "location_name",
            add_hours(time, step).alias("hour_time"),
            F.when(step > 0, interpolated_temp).otherwise(temp).alias("temp_c"),
            (step > 0).alias("is_filled"),
        )
    )


def _hours_between(start: Column, end: Column) -> Column:
    return floor_div_interval(end - start, HOUR)
