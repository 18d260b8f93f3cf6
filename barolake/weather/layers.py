"""Pipeline steps that load weather data from API responses into bronze, silver and the warehouse.

Every lake step is idempotent: rerunning it after an interruption neither loses nor duplicates rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barolake.functions.clock import time_literal
from barolake.operators.cleaning import DatasetSpec, clean_and_deduplicate
from barolake.operators.latest import latest_per_key
from barolake.operators.merging import latest_batch_per_key
from barolake.operators.numbering import number_rows
from barolake.scratch import staged
from barolake.session import run_concurrently
from barolake.sources.marks import Watermark, MarkStore
from barolake.sources.warehouse import WarehouseTable
from barolake.weather.documents import (
    HOUR_ID,
    parse_hours_and_failures,
    snapshots,
    succeeded,
)
from barolake.weather.rules import HISTORY, HOURLY, Schedule
from barolake.weather.tables import has_table, read_table
from barolake.weather.workspace import Workspace

HISTORY_DATASET = "history_responses"

# Later arrivals sort higher. Rows ingested by this pipeline sort after the lake's seed rows.
_ARRIVAL_ORDER = (*HOUR_ID, "landing_id")


def open_watermarks(work: Workspace, tables_dir: str) -> MarkStore:
    """Open the workspace's watermark store, seeding missing datasets from ``ingest_marks``."""
    return work.marks().register(read_table(work.spark, tables_dir, "ingest_marks"))


def open_warehouse(work: Workspace, tables_dir: str, name: str) -> WarehouseTable:
    """Open or create a warehouse table, seeding a new one from the matching input table, if any."""
    has_seed = has_table(work.spark, tables_dir, name)
    seed_df = read_table(work.spark, tables_dir, name) if has_seed else None
    return work.warehouse_table(name).create_if_absent(seed_df)


def land_snapshots(work: Workspace, responses: DataFrame, run_by_run: bool) -> None:
    """Replace the bronze snapshots for every location in the responses.

    With ``run_by_run``, each location keeps only the responses from its latest run. Otherwise all
    responses are treated as one batch. Responses without a location name are quarantined.
    """
    is_name_null = F.col("location_name").isNull()
    outcome = F.when(succeeded() & is_name_null, "no_name").otherwise(F.col("outcome"))

    def replace_locations(valid_df: DataFrame) -> None:
        if run_by_run:
            valid_df = latest_batch_per_key(valid_df, ["location_name"], "run_utc")
        bronze = work.bronze_current()
        bronze.recover()
        # A snapshot's id is its request id offset past the seed ids, so ids are stable on reruns.
        # Each stored row yields that offset or a lower value, so the maximum recovers it.
        id_offset = F.max(F.col("landing_id") - F.coalesce("request_id", F.lit(0)))
        landing_id = F.col("request_id") + (
            bronze.read().agg(id_offset).first()[0] or 0
        )
        deduped_df = valid_df.dropDuplicates(["request_id"]).withColumn(
            "landing_id", landing_id
        )
        bronze.replace_keys(deduped_df, ["location_name"])

    with staged(snapshots(responses).withColumn("outcome", outcome)) as parsed_df:
        run_concurrently(
            work.spark,
            lambda: work.set_aside("current_responses", parsed_df.filter(is_name_null)),
            lambda: replace_locations(parsed_df.filter(~is_name_null)),
        )


def land_hours(
    work: Workspace,
    responses: DataFrame,
    watermark: Watermark,
    schedule: Schedule = HOURLY,
) -> Watermark:
    """Append in-window hourly rows past the watermark to bronze, and return the new watermark."""
    with staged(parse_hours_and_failures(responses, schedule)) as parsed_df:
        _, new_watermark = run_concurrently(
            work.spark,
            lambda: work.set_aside(HISTORY_DATASET, parsed_df.filter(~succeeded())),
            lambda: work.marks().land_increment(
                watermark,
                parsed_df,
                "hour_time",
                lambda df: append_hours(work, df, watermark),
            ),
        )
    return new_watermark


def append_hours(work: Workspace, hours_df: DataFrame, watermark: Watermark) -> None:
    """Append rows already filtered by ``watermark`` to bronze, skipping any previously written."""
    with_watermark_df = hours_df.withColumn(
        "mark_before", time_literal(watermark.value)
    )
    bronze = work.bronze_history()
    write_hours_with_ids(
        work, bronze.missing(with_watermark_df, HOUR_ID), bronze.append
    )


def write_hours_with_ids(
    work: Workspace, hours_df: DataFrame, write: Callable[[DataFrame], None]
) -> None:
    """Write distinct hourly rows with the next landing ids, which reports use as arrival order."""
    bronze = work.bronze_history()
    id_marker = work.last_id("bronze_history")
    last_id = id_marker.get(bronze.read, "landing_id")
    numbered_df = number_rows(
        hours_df.drop("landing_id"), HOUR_ID, "landing_id", last_id + 1
    )
    if n_rows := numbered_df.count():
        with id_marker.moving_to(last_id + n_rows):
            write(numbered_df)


def latest_clean(
    bronze_df: DataFrame, spec: DatasetSpec, then_by: Sequence[str] = ()
) -> DataFrame:
    """Return the latest cleaned row per location. Break ties by ``then_by``, then last arrival."""
    return clean_and_deduplicate(
        bronze_df, spec, [*then_by, *arrival_order(bronze_df)]
    ).select(*spec.schema)


def arrival_order(bronze_df: DataFrame) -> Sequence[str]:
    """Return the columns that sort bronze rows in arrival order."""
    return [name for name in _ARRIVAL_ORDER if name in bronze_df.columns]


def write_silver_current(work: Workspace, latest_df: DataFrame) -> DataFrame:
    """Upsert current conditions into silver by location, and return the full table."""
    silver = work.silver_current()
    silver.replace_keys(latest_df, ["location_name"])
    return silver.read()


def write_silver_history(work: Workspace, latest_df: DataFrame) -> DataFrame:
    """Overwrite the affected hourly silver partitions, and return the latest row per location.

    Other partitions are unchanged and retain the latest readings from earlier runs.
    """
    silver = work.silver_history()
    silver.replace_partitions(latest_df)
    return latest_per_key(silver.read(), [HISTORY.key], HISTORY.recency)


def refresh_latest_readings(work: Workspace, latest_df: DataFrame) -> DataFrame:
    """Upsert cleaned readings by location unless the stored row is newer, and return all rows."""

    def merge_latest(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        combined_df = existing_df.withColumn("is_given", F.lit(False)).unionByName(
            updates_df
        )
        return latest_per_key(
            combined_df, [HISTORY.key], [*HISTORY.recency, "is_given"]
        )

    table = work.latest_readings()
    table.merge(latest_df.withColumn("is_given", F.lit(True)), merge_latest)
    return table.read()
