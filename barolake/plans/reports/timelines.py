"""Time series reports on each location's readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barolake.functions.clock import DAY, HOUR
from barolake.operators.joins import lookup_join
from barolake.operators.series import (
    TrailingWindow,
    as_of_join,
    number_streaks,
    value_at_offset,
    with_trailing_columns,
    with_window_columns,
)
from barolake.scratch import store
from barolake.weather.readings import (
    READING_KEY,
    read_clock_hours,
    read_measures,
    read_readings,
)
from barolake.weather.rules import is_plausible, is_wet, plausible_or_null
from barolake.weather.tables import read_table

SPIKE_THRESHOLD_DEGREES = 8
STUCK_HOURS = 6
MIN_BASELINE_READINGS = 3
MAX_READING_AGE = 3 * HOUR

_LOCATION_KEY = ["location_name"]
_STREAK_KEY = ["location_name", "streak_no"]


def rolling_day_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute rolling 24-hour rain and temperatures and the 3-hour pressure change per reading."""
    measures = ("temp_c", "pressure_mb", "precip_mm")
    readings_df = read_readings(spark, tables_dir, *measures)

    def build_metrics(window: TrailingWindow) -> dict[str, Column]:
        pressure = F.col("pressure_mb")
        return {
            "n_readings": window.sum(F.lit(1)),
            "precip_24h_mm": window.sum(F.col("precip_mm")),
            "min_temp_24h": window.min(F.col("temp_c")),
            "max_temp_24h": window.max(F.col("temp_c")),
            "pressure_change_3h": pressure - window.value_before(pressure, 3 * HOUR),
        }

    cleaned_df = readings_df.withColumns(
        {name: plausible_or_null(name) for name in measures}
    )
    return with_trailing_columns(
        cleaned_df, _LOCATION_KEY, "hour_time", build_metrics, DAY
    ).drop(*measures)


def rain_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each location's streaks of consecutive wet hours, with length, total and peak rain."""
    wet_hours_df = read_clock_hours(spark, tables_dir, "precip_mm").filter(is_wet())
    return (
        number_streaks(wet_hours_df, _LOCATION_KEY, "hour_time", _is_next_hour)
        .groupBy(*_STREAK_KEY)
        .agg(
            F.min("hour_time").alias("first_hour"),
            F.max("hour_time").alias("last_hour"),
            F.count("*").alias("n_hours"),
            F.sum("precip_mm").alias("total_precip_mm"),
            F.max("precip_mm").alias("peak_precip_mm"),
            F.min_by("hour_time", F.struct(-F.col("precip_mm"), "hour_time")).alias(
                "peak_hour"
            ),
        )
        .drop("streak_no")
    )


def compare_temperature_to_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each temperature to the median for its location and hour of day.

    The median is exact. Partial aggregation counts readings by temperature in each task, so only
    distinct values per location and hour are shuffled, however often the location reports.
    """
    valid_df = read_readings(spark, tables_dir, "temp_c").filter(is_plausible("temp_c"))
    readings_df = store(valid_df.withColumn("hour_of_day", F.hour("hour_time"))).rows
    group_cols = ["location_name", "hour_of_day"]
    n_readings = F.count("*")
    baseline = F.when(n_readings >= MIN_BASELINE_READINGS, F.median("temp_c"))
    baselines_df = readings_df.groupBy(*group_cols).agg(
        n_readings.alias("n_peers"), baseline.alias("normal_temp_c")
    )
    joined_df = lookup_join(readings_df, store(baselines_df), group_cols, "inner").drop(
        "hour_of_day"
    )
    return joined_df.withColumn("anomaly_c", F.col("temp_c") - F.col("normal_temp_c"))


def suspect_temperatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect one-hour temperature spikes and hours when a sensor was stuck on one value."""
    valid_df = read_clock_hours(spark, tables_dir, "temp_c").filter(
        is_plausible("temp_c")
    )
    temp = F.col("temp_c")
    rise = F.col("rise")
    fall = F.col("fall")
    deltas_df = with_window_columns(
        valid_df,
        _LOCATION_KEY,
        "hour_time",
        lambda window: {
            "rise": temp - value_at_offset(temp, window, -HOUR),
            "fall": temp - value_at_offset(temp, window, HOUR),
        },
        back=HOUR,
        ahead=HOUR,
    )
    is_peak = (rise > SPIKE_THRESHOLD_DEGREES) & (fall > SPIKE_THRESHOLD_DEGREES)
    is_dip = (rise < -SPIKE_THRESHOLD_DEGREES) & (fall < -SPIKE_THRESHOLD_DEGREES)
    flag = F.when(is_peak | is_dip, "spike").when((rise == 0) | (fall == 0), "stuck")
    flagged_df = store(
        deltas_df.select(*READING_KEY, temp, flag.alias("flag")).dropna()
    ).rows

    streaks_df = number_streaks(
        flagged_df.filter(F.col("flag") == "stuck"),
        _LOCATION_KEY,
        "hour_time",
        lambda before, row: _is_next_hour(before, row) & (before.temp_c == row.temp_c),
    )
    streaks_df = store(streaks_df).rows
    lengths_df = streaks_df.groupBy(*_STREAK_KEY).agg(F.count("*").alias("n_hours"))
    stuck_df = lookup_join(
        streaks_df,
        store(lengths_df.filter(F.col("n_hours") >= STUCK_HOURS)),
        _STREAK_KEY,
        "inner",
    )
    spikes_df = flagged_df.filter(F.col("flag") == "spike").withColumn(
        "n_hours", F.lit(1)
    )
    return stuck_df.drop("streak_no").unionByName(spikes_df)


def snapshots_with_last_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As-of join each snapshot to its location's most recent reading, with a 3-hour tolerance."""
    snapshots_df = read_table(spark, tables_dir, "bronze_current").select(
        "landing_id",
        "location_name",
        "current_last_updated",
        F.col("current_condition_text").alias("condition_text"),
    )
    readings_df = read_measures(spark, tables_dir)
    joined_df = as_of_join(
        snapshots_df,
        readings_df,
        _LOCATION_KEY,
        "current_last_updated",
        "hour_time",
        MAX_READING_AGE,
    )
    return joined_df.dropDuplicates(["landing_id"])


def _is_next_hour(before: Column, row: Column) -> Column:
    return row.hour_time == before.hour_time + HOUR
