"""Exact data profiles of the bronze tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barolake.functions.clock import HOUR, MINUTE, floor_div_interval
from barolake.operators.cleaning import drop_null_keys
from barolake.operators.joins import lookup_join, union_with_source
from barolake.operators.profile import column_profile, compute_cleaning_funnel
from barolake.scratch import store
from barolake.weather.rules import CURRENT, HISTORY, HOURLY, PLACE_KEY, Schedule
from barolake.weather.tables import read_table

FRESHNESS_THRESHOLD = HOUR


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the type, row count and missing values of every column in both bronze tables."""
    table_names = ("bronze_current", "bronze_history")
    profiles = {
        name: column_profile(read_table(spark, tables_dir, name))
        for name in table_names
    }
    return union_with_source(profiles, label="table_name")


def cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the cleaning outcomes of the bronze rows: dropped, filled, superseded or kept."""
    specs = {"current": CURRENT, "history": HISTORY.retyped({"obs_hour": "int"})}
    funnels = {
        dataset: compute_cleaning_funnel(
            read_table(spark, tables_dir, f"bronze_{dataset}"), spec, "landing_id"
        )
        for dataset, spec in specs.items()
    }
    return union_with_source(funnels, label="dataset")


def stale_locations(
    spark: SparkSession, tables_dir: str, schedule: Schedule = HOURLY
) -> DataFrame:
    """Report locations whose latest conditions were over an hour old at the last run, and why."""
    snapshots_df = read_table(spark, tables_dir, "bronze_current")
    last_run = snapshots_df.agg(F.max("run_utc")).scalar()
    age = schedule.local(last_run) - F.col("last_updated")
    reason = F.when(F.col("last_run_utc") < last_run, "not_fetched").otherwise(
        "not_refreshed"
    )
    return (
        drop_null_keys(snapshots_df, ["location_name"])
        .groupBy("location_name")
        .agg(
            F.max("current_last_updated").alias("last_updated"),
            F.max("run_utc").alias("last_run_utc"),
        )
        .filter(F.col("last_updated").isNull() | (age > FRESHNESS_THRESHOLD))
        .withColumns({"age_minutes": floor_div_interval(age, MINUTE), "reason": reason})
    )


def name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find distinct places that share a name and count the runs in which they appear together."""
    snapshots_df = drop_null_keys(
        read_table(spark, tables_dir, "bronze_current"), PLACE_KEY
    )
    places_df = snapshots_df.select(*PLACE_KEY).distinct()
    place_counts_df = places_df.groupBy("location_name").agg(
        F.count("*").alias("n_places")
    )
    collisions_df = lookup_join(
        snapshots_df,
        store(place_counts_df.filter("n_places > 1")),
        ["location_name"],
        "inner",
    )
    # After aggregation, each name has one row per place and run.
    n_places_in_run = F.count("*").over(Window.partitionBy("location_name", "run_utc"))
    return (
        collisions_df.groupBy(*PLACE_KEY, "n_places", "run_utc")
        .agg(F.count_distinct("landing_id").alias("n_rows"))
        .withColumn("is_shared", n_places_in_run > 1)
        .groupBy(*PLACE_KEY, "n_places")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count_if("is_shared").alias("n_shared_runs"),
        )
        .withColumnsRenamed(
            {"location_region": "region_name", "location_country": "country_name"}
        )
    )
