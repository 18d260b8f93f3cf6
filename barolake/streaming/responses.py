"""Tables that are updated incrementally from streams of API responses."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barolake.functions.clock import to_date
from barolake.operators.cleaning import (
    clean_and_deduplicate,
    drop_null_keys,
    select_and_rename,
)
from barolake.operators.joins import union_by_name
from barolake.operators.latest import latest_per_key
from barolake.scratch import staged
from barolake.session import run_concurrently
from barolake.sources.lake import LakeTable, View, by_date, by_hour
from barolake.streaming.runner import process_available_batches
from barolake.weather.documents import (
    HOUR_ID,
    parse_hours_and_failures,
    parse_responses,
    snapshots,
    succeeded,
    window_hours,
)
from barolake.weather.layers import HISTORY_DATASET
from barolake.weather.readings import READING_KEY
from barolake.weather.rules import CURRENT, HOURLY, Schedule
from barolake.weather.tables import MEASURE_COLUMNS
from barolake.weather.workspace import BRONZE_HOUR_PARTITIONS, RUN_DATE, Workspace

OUTAGE_GAP = timedelta(minutes=90)

_OUTAGE_SCHEMA = {
    "location_id": "bigint",
    "first_utc": "timestamp_ntz",
    "last_utc": "timestamp_ntz",
    "n_failures": "bigint",
    "n_no_connection": "bigint",
}
_LOCATION_RUN_KEY = ["location_id", "run_utc"]
_PAIR_ID = ["current_request_id", "history_request_id", "hour_pos"]
# Output-to-source column mappings for each side of the join.
_CONDITION_COLUMNS = {
    "current_request_id": "request_id",
    "location_id": "location_id",
    "run_utc": "run_utc",
    "condition_text": "current_condition_text",
    "current_temp_c": "current_temp_c",
}
_HOUR_COLUMNS = {
    "history_request_id": "request_id",
    "hour_pos": "hour_pos",
    "location_id": "location_id",
    "run_utc": "run_utc",
    "hour_time": "hour_time",
    "hour_temp_c": "temp_c",
}


def merge_hours_into_bronze(
    work: Workspace, responses: DataFrame, schedule: Schedule = HOURLY
) -> LakeTable:
    """Upsert the latest in-window row per location and hour into bronze date/hour partitions."""
    schema = {
        "location_name": "string",
        "hour_time": "timestamp_ntz",
        "request_id": "bigint",
        "update_date": "date",
        "update_hour": "int",
        **MEASURE_COLUMNS,
    }
    bronze = work.table("bronze/streamed_history", schema, BRONZE_HOUR_PARTITIONS)

    def process_batch(batch_df: DataFrame) -> None:
        with staged(parse_hours_and_failures(batch_df, schedule)) as parsed_df:
            valid_df = drop_null_keys(parsed_df, READING_KEY).select(
                *schema, "hour_pos"
            )
            latest_df = latest_per_key(valid_df, READING_KEY, HOUR_ID)
            run_concurrently(
                work.spark,
                lambda: work.set_aside(HISTORY_DATASET, parsed_df.filter(~succeeded())),
                lambda: bronze.upsert_latest(latest_df, READING_KEY, ["request_id"]),
            )

    process_available_batches(
        responses, work.path("checkpoints/bronze_history"), process_batch
    )
    return bronze


def keep_latest_conditions(work: Workspace, responses: DataFrame) -> LakeTable:
    """Upsert the latest cleaned conditions per location, ignoring late-arriving older snapshots."""
    schema = {"location_name": "string", "request_id": "bigint", **CURRENT.schema}
    silver = work.bucketed_table("silver/latest_conditions", schema)

    def process_batch(batch_df: DataFrame) -> None:
        latest_df = clean_and_deduplicate(
            snapshots(batch_df), CURRENT, tie_break=["request_id"]
        )
        silver.upsert_latest(latest_df, [CURRENT.key], [*CURRENT.recency, "request_id"])

    process_available_batches(
        responses, work.path("checkpoints/latest_conditions"), process_batch
    )
    return silver


def track_outages(
    work: Workspace, responses: DataFrame, gap: timedelta = OUTAGE_GAP
) -> View:
    """Sessionize each location's failed requests into outages of failures less than ``gap`` apart.

    An outage is stored as one segment per date, and the segments are merged on read. A batch
    therefore reads and rewrites only the dates of its own failures, regardless of outage duration.
    """
    failure_schema = {
        "request_id": "bigint",
        "location_id": "bigint",
        "run_utc": "timestamp_ntz",
        "http_status": "int",
    }
    failures = work.table("state/failures", failure_schema, [RUN_DATE])
    segments = work.table("reports/outages", _OUTAGE_SCHEMA, [by_date("first_utc")])

    def process_batch(batch_df: DataFrame) -> None:
        with staged(
            failures.conform(parse_responses(batch_df).filter(~succeeded()))
        ) as failed_df:
            failures.append_missing(failed_df, ["request_id"])
            affected_df = failures.read_partitions_of(failed_df)
        per_run_df = affected_df.groupBy(
            "location_id", F.col("run_utc").alias("first_utc")
        ).agg(
            F.max("run_utc").alias("last_utc"),
            F.count("*").alias("n_failures"),
            F.count_if(F.col("http_status").isNull()).alias("n_no_connection"),
        )
        dated_df = per_run_df.withColumn("date", to_date(F.col("first_utc")))
        segments.replace_partitions(
            merge_outages(dated_df, ["location_id", "date"], gap)
        )

    process_available_batches(
        responses, work.path("checkpoints/outages"), process_batch
    )
    return View(lambda: merge_outages(segments.read(), ["location_id"], gap))


def merge_outages(
    outages_df: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Merge outages less than ``gap`` apart per key. A key's input outages must not overlap."""
    window_spec = Window.partitionBy(*keys).orderBy("first_utc")
    is_new_outage = F.col("first_utc") >= F.lag("last_utc").over(window_spec) + gap
    return (
        outages_df.withColumn("opens", is_new_outage)
        .withColumn("outage_no", F.count_if("opens").over(window_spec))
        .groupBy(*keys, "outage_no")
        .agg(
            F.min("first_utc").alias("first_utc"),
            F.max("last_utc").alias("last_utc"),
            F.sum("n_failures").alias("n_failures"),
            F.sum("n_no_connection").alias("n_no_connection"),
        )
        .drop("outage_no")
    )


def pair_endpoints(
    work: Workspace, current: DataFrame, history: DataFrame, schedule: Schedule = HOURLY
) -> LakeTable:
    """Join current conditions to in-window hourly rows on location and run, and append new matches.

    Both sides are kept in a state table partitioned by run hour, so rows match regardless of
    arrival order. Each batch computes only the matches that involve its own rows.
    """
    conditions_df = select_and_rename(
        snapshots(current).filter(succeeded()), _CONDITION_COLUMNS
    )
    hours_df = select_and_rename(window_hours(history, schedule), _HOUR_COLUMNS)
    combined_df = union_by_name([conditions_df, hours_df])
    schema = dict(
        combined_df.select(*_PAIR_ID, *combined_df.drop(*_PAIR_ID).columns).dtypes
    )
    state = work.table("state/pair_sides", schema, by_hour("run_utc"))
    pairs = work.table("reports/pairs", schema, by_hour("run_utc"))

    def join_endpoints(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        is_hour = F.col("hour_pos").isNotNull()
        current_df = left_df.filter(~is_hour).select(*_CONDITION_COLUMNS)
        return current_df.join(
            right_df.filter(is_hour).select(*_HOUR_COLUMNS), _LOCATION_RUN_KEY
        )

    def process_batch(batch_df: DataFrame) -> None:
        with staged(batch_df.dropDuplicates(_PAIR_ID)) as new_df:
            state.append_missing(new_df, _PAIR_ID)
            state_df = state.read_partitions_of(new_df)
            pairs.append_missing(
                join_endpoints(new_df, state_df).union(
                    join_endpoints(state_df, new_df)
                ),
                _PAIR_ID,
            )

    process_available_batches(
        combined_df, work.path("checkpoints/pairs"), process_batch
    )
    return pairs
