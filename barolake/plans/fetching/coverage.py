"""Fetch coverage reports: request outcomes, gaps, retries and duplicate locations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barolake.functions.clock import MICROSECOND, count_clock_hours
from barolake.operators.cleaning import drop_null_keys
from barolake.operators.components import with_component
from barolake.operators.joins import lookup_join, join_parents_to_children
from barolake.scratch import store
from barolake.weather.documents import (
    CURRENT_ENDPOINT,
    HISTORY_ENDPOINT,
    HOUR_ID,
    in_window,
    parse_responses,
    read_all_responses,
    read_responses,
    snapshots,
    succeeded,
    window_hours,
)
from barolake.weather.rules import HOURLY, PLACE_KEY, Schedule
from barolake.weather.tables import read_table


def fetch_outcomes_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count request outcomes and locations with no successful response, per run and endpoint."""
    outcomes = ("ok", "no_connection", "http_error", "not_json")
    per_location_df = (
        parse_responses(read_all_responses(spark, tables_dir))
        .select("run_utc", "endpoint", "location_id", "request_id", "outcome")
        .distinct()
        .groupBy("run_utc", "endpoint", "location_id")
        .agg(*(F.count_if(F.col("outcome") == name).alias(name) for name in outcomes))
    )
    return per_location_df.groupBy("run_utc", "endpoint").agg(
        *(F.sum(name).alias(f"n_{name}") for name in outcomes),
        F.count("*").alias("n_locations"),
        F.count_if(F.col("ok") == 0).alias("n_unanswered"),
    )


def list_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List requests that failed every attempt in a run, with the next run where they succeeded."""
    request_key = ["endpoint", "location_id", "dt"]
    per_run_df = (
        parse_responses(read_all_responses(spark, tables_dir))
        .groupBy(*request_key, "run_utc")
        .agg(
            F.max("request_id").alias("last_request_id"),
            F.count_distinct("request_id").alias("n_attempts"),
            F.max_by("http_status", "request_id").alias("last_status"),
            F.bool_or(succeeded()).alias("answered"),
        )
    )
    # After aggregation, each request has one row per run regardless of the number of attempts.
    later_runs = Window.partitionBy(*request_key).orderBy(F.desc("run_utc"))
    recovered_utc = F.min(F.when(F.col("answered"), F.col("run_utc"))).over(later_runs)
    return (
        per_run_df.withColumn("recovered_utc", recovered_utc)
        .filter(~F.col("answered"))
        .select(
            "endpoint",
            "last_request_id",
            "run_utc",
            "location_id",
            "dt",
            "n_attempts",
            "last_status",
            "recovered_utc",
        )
    )


def audit_run_windows(
    spark: SparkSession, tables_dir: str, schedule: Schedule = HOURLY
) -> DataFrame:
    """Report each run's window, hours skipped since the previous run, and row timeliness."""
    start = schedule.window_start(F.col("run_utc"))
    end = schedule.window_end(F.col("run_utc"))
    hour = F.col("hour_time")
    timeliness_conditions = {
        "n_in_window": in_window(schedule),
        "n_late": hour < start,
        "n_early": hour > end,
        "n_timeless": hour.isNull(),
    }
    counts_df = (
        read_table(spark, tables_dir, "bronze_history")
        .select("landing_id", "run_utc", "hour_time")
        .distinct()
        .groupBy("run_utc")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in timeliness_conditions.items()
            )
        )
    )
    # The run log grows by about one row per hour, so a single-partition window is fine.
    previous_end = F.lag(end).over(Window.orderBy("run_utc"))
    n_skipped_hours = count_clock_hours(previous_end + MICROSECOND, start - MICROSECOND)
    windows_df = read_table(spark, tables_dir, "ingest_runs").select(
        "run_utc",
        start.alias("window_start"),
        end.alias("window_end"),
        count_clock_hours(start, end).cast("int").alias("n_window_hours"),
        n_skipped_hours.alias("n_skipped_hours"),
    )
    return windows_df.join(counts_df, "run_utc", "left").fillna(
        0, list(timeliness_conditions)
    )


def locations_with_window_hours(
    spark: SparkSession, tables_dir: str, schedule: Schedule = HOURLY
) -> DataFrame:
    """Full outer join the tracked locations with their fetched hourly readings."""
    fetched_df = window_hours(
        read_responses(spark, tables_dir, HISTORY_ENDPOINT), schedule
    )
    hour_columns = [*HOUR_ID, "location_name", "hour_time", "temp_c"]
    hours_df = store(
        fetched_df.select("location_id", *hour_columns).dropDuplicates(list(HOUR_ID))
    ).rows
    locations_df = read_table(spark, tables_dir, "tracked_locations")
    match_kind = (
        F.when(~F.col("has_child"), "location_only")
        .when(~F.col("has_parent"), "hour_only")
        .otherwise("both")
    )
    return join_parents_to_children(locations_df, hours_df, ["location_id"]).select(
        "location_id", match_kind.alias("match_kind"), "q", *hour_columns
    )


def group_equivalent_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group tracked locations that resolve to the same place, directly or transitively."""
    responses_df = read_responses(spark, tables_dir, CURRENT_ENDPOINT)
    location_places_df = store(
        snapshots(responses_df).select("location_id", *PLACE_KEY).distinct()
    ).rows
    resolved_df = drop_null_keys(location_places_df, PLACE_KEY)
    # An edge to each place's lowest location ID connects its locations without building all pairs.
    min_ids = store(
        resolved_df.groupBy(*PLACE_KEY).agg(F.min("location_id").alias("first_id"))
    )
    edges_df = lookup_join(resolved_df, min_ids, PLACE_KEY).select(
        "location_id", "first_id"
    )

    vertices_df = location_places_df.groupBy("location_id").agg(
        F.call_function("count", *PLACE_KEY).alias("n_places")
    )
    components_df = store(with_component(vertices_df, "location_id", edges_df)).rows
    component_sizes = store(
        components_df.groupBy("component").agg(F.count("*").alias("group_size"))
    )
    return lookup_join(components_df, component_sizes, ["component"]).select(
        "location_id", F.col("component").alias("group_id"), "group_size", "n_places"
    )
