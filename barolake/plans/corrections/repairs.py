"""Fill history gaps by re-fetching the data or imputing it from neighbouring locations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barolake.functions.clock import to_date
from barolake.operators.cleaning import drop_null_keys
from barolake.operators.joins import lookup_join
from barolake.operators.latest import top_n_per_key, latest_per_key
from barolake.plans.corrections.holes import history_gaps
from barolake.plans.reports.neighbours import nearest_locations
from barolake.scratch import store
from barolake.session import run_concurrently
from barolake.weather.documents import CURRENT_ENDPOINT, read_responses, snapshots
from barolake.weather.readings import READING_KEY, read_clock_hours
from barolake.weather.rules import is_plausible
from barolake.weather.tables import read_table


def plan_gap_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one history request for each location and date with missing hours.

    Each request uses the tracked location that most recently resolved to the name. If there is
    none, ``location_id`` and ``q`` are null: the location is no longer tracked and must be added
    again before it can be backfilled.
    """
    current_snapshots = snapshots(read_responses(spark, tables_dir, CURRENT_ENDPOINT))
    resolved = (
        drop_null_keys(current_snapshots, ["location_name"])
        .groupBy("location_name", "location_id")
        .agg(F.max("request_id").alias("request_id"))
        .join(read_table(spark, tables_dir, "tracked_locations"), "location_id")
    )
    locations = latest_per_key(resolved, ["location_name"], ["request_id"])
    daily_gaps = (
        _split_gaps_by_date(spark, tables_dir)
        .groupBy("location_name", "dt")
        .agg(
            F.sum(F.col("last_hour") - F.col("first_hour") + 1).alias("n_missing_hours")
        )
    )
    return daily_gaps.join(locations, "location_name", "left").select(
        *daily_gaps.columns, "location_id", "q"
    )


def fill_gaps_from_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impute each missing hour's temperature from the nearest neighbour with a valid reading."""
    valid_readings = read_clock_hours(spark, tables_dir, "temp_c").filter(
        is_plausible("temp_c")
    )
    with_date = valid_readings.withColumn("dt", to_date(F.col("hour_time")))
    gaps, neighbours, temperatures = run_concurrently(
        spark,
        lambda: store(_split_gaps_by_date(spark, tables_dir)),
        lambda: store(nearest_locations(spark, tables_dir).drop("rank_no")),
        lambda: store(with_date.withColumnRenamed("location_name", "neighbour_name")),
    )
    gap_neighbours = lookup_join(gaps.rows, neighbours, ["location_name"], "inner")
    candidates = (
        lookup_join(gap_neighbours, temperatures, ["neighbour_name", "dt"], "inner")
        .filter(F.hour("hour_time").between(F.col("first_hour"), F.col("last_hour")))
        .select(*READING_KEY, "neighbour_name", "distance_m", "temp_c")
    )
    return top_n_per_key(
        candidates, READING_KEY, ["distance_m", "neighbour_name"], 1
    ).drop("rank_no")


def _split_gaps_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split each gap into one row per date ``dt``, bounded by ``first_hour`` and ``last_hour``."""
    start = F.col("gap_start")
    end = F.col("gap_end")
    day_offset = F.col("day_no")
    day_offsets = F.explode(F.sequence(F.lit(0), F.col("n_dates").cast("int") - 1))
    return (
        history_gaps(spark, tables_dir)
        .withColumn("day_no", day_offsets)
        .select(
            "location_name",
            (to_date(start) + day_offset).alias("dt"),
            F.when(day_offset == 0, F.hour(start)).otherwise(0).alias("first_hour"),
            F.when(day_offset == F.col("n_dates") - 1, F.hour(end))
            .otherwise(23)
            .alias("last_hour"),
        )
    )
