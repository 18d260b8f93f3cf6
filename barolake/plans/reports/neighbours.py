"""Spatial reports on nearby locations, using great-circle distances in whole metres."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barolake.functions.clock import HOUR, to_epoch_micros
from barolake.functions.sphere import to_cartesian, is_valid_coordinate
from barolake.operators.cleaning import drop_null_keys
from barolake.operators.latest import latest_per_key
from barolake.operators.nearby import (
    SearchRange,
    cluster_within_range,
    find_nearest_neighbours,
    join_within_range,
)
from barolake.scratch import store
from barolake.weather.readings import READING_KEY, read_readings
from barolake.weather.rules import is_plausible, is_wet
from barolake.weather.tables import read_table

_POSITION = ("location_lat", "location_lon")


def nearest_locations(
    spark: SparkSession, tables_dir: str, count: int = 3, max_distance_m: int = 25_000
) -> DataFrame:
    """Find each location's nearest neighbours, for use as fallbacks when its request fails."""
    snapshots_df = read_table(spark, tables_dir, "bronze_current")
    positions_df = drop_null_keys(snapshots_df, ["location_name"]).select(
        "location_name", "landing_id", *_POSITION
    )
    latest_df = latest_per_key(
        _filter_valid_coordinates(positions_df), ["location_name"], ["landing_id"]
    )
    return find_nearest_neighbours(
        _to_cartesian(latest_df), "location_name", count, max_distance_m
    )


def neighbour_temperature_check(
    spark: SparkSession, tables_dir: str, radius_m: int = 5_000
) -> DataFrame:
    """Compare each temperature to the mean of other locations within a radius at the same time."""
    readings_df = read_readings(spark, tables_dir, "temp_c", *_POSITION).filter(
        is_plausible("temp_c")
    )
    points_df = store(_to_spatiotemporal(readings_df).withColumn("n", F.lit(1))).rows
    joined_df = join_within_range(
        points_df, SearchRange(radius_m), {"n": F.sum, "temp_c": F.sum}
    )
    # The range join matches each reading to itself, so subtract it from the totals.
    n_neighbours = F.sum("near_n") - 1
    neighbour_mean = F.try_divide(F.sum("near_temp_c") - F.col("temp_c"), n_neighbours)
    return (
        joined_df.groupBy(*READING_KEY, "temp_c")
        .agg(
            n_neighbours.alias("n_neighbours"), neighbour_mean.alias("neighbour_temp_c")
        )
        .withColumn("difference_c", F.col("temp_c") - F.col("neighbour_temp_c"))
    )


def cluster_rain_systems(
    spark: SparkSession, tables_dir: str, radius_m: int = 5_000
) -> DataFrame:
    """Cluster wet readings at nearby locations and consecutive hours into rain systems."""
    readings_df = read_readings(
        spark, tables_dir, "landing_id", "precip_mm", *_POSITION
    )
    wet_df = _to_spatiotemporal(readings_df.filter(is_wet()))
    clustered_df = cluster_within_range(
        wet_df, "landing_id", SearchRange(radius_m, ahead=HOUR)
    )
    return clustered_df.groupBy(F.col("component").alias("system_id")).agg(
        F.min("hour_time").alias("first_time"),
        F.max("hour_time").alias("last_time"),
        F.count("*").alias("n_readings"),
        F.count_distinct("location_name").alias("n_locations"),
        F.max("precip_mm").alias("peak_precip_mm"),
    )


def _filter_valid_coordinates(df: DataFrame) -> DataFrame:
    return df.filter(is_valid_coordinate(*map(F.col, _POSITION)))


def _to_cartesian(df: DataFrame) -> DataFrame:
    return df.withColumns(to_cartesian(*map(F.col, _POSITION))).drop(*_POSITION)


def _to_spatiotemporal(readings_df: DataFrame) -> DataFrame:
    return _to_cartesian(_filter_valid_coordinates(readings_df)).withColumn(
        "t", to_epoch_micros(F.col("hour_time"))
    )
