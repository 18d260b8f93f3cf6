"""Measure the reliability of hourly values at fetch time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barolake.functions.clock import HOUR, truncate_to_hour, floor_div_interval
from barolake.operators.cleaning import drop_null_keys
from barolake.operators.latest import latest_per_key
from barolake.weather.documents import (
    CURRENT_ENDPOINT,
    HISTORY_ENDPOINT,
    HOUR_ID,
    explode_hours,
    read_responses,
    snapshots,
)
from barolake.weather.readings import READING_KEY
from barolake.weather.rules import HOURLY, Schedule, plausible_or_null
from barolake.weather.tables import MEASURES


def hour_revisions_by_lead(
    spark: SparkSession, tables_dir: str, schedule: Schedule = HOURLY
) -> DataFrame:
    """Aggregate each measure's deviation from its final version by lead time in hours."""
    version_key = [*READING_KEY, "run_utc"]
    hours = explode_hours(read_responses(spark, tables_dir, HISTORY_ENDPOINT))
    versions = drop_null_keys(hours, READING_KEY).select(
        *version_key, *HOUR_ID, *MEASURES
    )
    # After deduplication, each reading has one row per run that fetched its date.
    latest_first = Window.partitionBy(*READING_KEY).orderBy(F.desc("run_utc"))
    lead_hours = floor_div_interval(
        F.col("hour_time") - schedule.local(F.col("run_utc")), HOUR
    )
    changes = latest_per_key(versions, version_key, HOUR_ID).select(
        lead_hours.alias("lead_hours"),
        (F.row_number().over(latest_first) == 1).alias("is_final"),
        *(
            F.abs(F.col(name) - F.first(name).over(latest_first)).alias(name)
            for name in MEASURES
        ),
    )
    return (
        changes.filter(~F.col("is_final"))
        .unpivot("lead_hours", list(MEASURES), "measure_name", "change")
        .filter(F.col("change").isNotNull())
        .groupBy("measure_name", "lead_hours")
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_if(F.col("change") != 0).alias("n_changed"),
            F.avg("change").alias("mean_abs_change"),
            F.max("change").alias("max_abs_change"),
        )
    )


def compare_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the location names and temperatures that the two endpoints return for each query.

    Uses each run's latest responses with a non-null name, matching the snapshot to the hour in
    which it was last updated. Returns one row per query and pair of resolved names. A consistent
    difference under the same name suggests two distinct locations that share it.
    """
    join_keys = ["location_id", "run_utc"]

    def normalize(
        df: DataFrame, prefix: str, time_col: str, temp_col: str, *order_by: str
    ) -> DataFrame:
        named_rows = drop_null_keys(df, ["location_name"])
        return named_rows.withColumn("temp_c", F.col(temp_col)).select(
            *join_keys,
            *order_by,
            F.col("location_name").alias(f"{prefix}_name"),
            truncate_to_hour(F.col(time_col)).alias(f"{prefix}_hour"),
            plausible_or_null("temp_c").alias(f"{prefix}_c"),
        )

    current = snapshots(read_responses(spark, tables_dir, CURRENT_ENDPOINT))
    current = normalize(
        current, "current", "current_last_updated", "current_temp_c", "request_id"
    )
    history = explode_hours(read_responses(spark, tables_dir, HISTORY_ENDPOINT))
    history = normalize(history, "history", "hour_time", "temp_c", *HOUR_ID)
    # Deduplicate repeated requests so each side has at most one row per location, run and hour.
    latest_hours = latest_per_key(history, [*join_keys, "history_hour"], HOUR_ID)
    latest_snapshots = latest_per_key(current, join_keys, ["request_id"]).drop(
        "request_id"
    )
    # Force a sort-merge join, as both sides grow with the responses. Spark estimates their size
    # from the compressed source files and would otherwise broadcast all hourly rows.
    joined = latest_hours.join(latest_snapshots.hint("merge"), join_keys)
    same_hour = F.coalesce(F.col("current_hour") == F.col("history_hour"), F.lit(False))
    difference = F.when(same_hour, F.col("current_c") - F.col("history_c"))
    same_name = (F.col("current_name") == F.col("history_name")).alias("is_same_name")
    return (
        latest_per_key(joined, join_keys, [same_hour, *HOUR_ID])
        .groupBy("location_id", "current_name", "history_name", same_name)
        .agg(
            F.count("*").alias("n_runs"),
            F.count(difference).alias("n_pairs"),
            F.avg(difference).alias("mean_difference_c"),
            F.avg(F.abs(difference)).alias("mean_abs_difference_c"),
            F.max(F.abs(difference)).alias("max_abs_difference_c"),
        )
    )
