"""Full and incremental ingestion of responses into bronze."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barolake.functions.clock import time_literal
from barolake.operators.merging import latest_batch_per_key
from barolake.scratch import staged
from barolake.weather.documents import (
    CURRENT_ENDPOINT,
    HISTORY_ENDPOINT,
    HOUR_ID,
    parse_hours_and_failures,
    read_responses,
    succeeded,
    window_hours,
)
from barolake.weather.layers import (
    HISTORY_DATASET,
    append_hours,
    land_hours,
    land_snapshots,
    open_watermarks,
    write_hours_with_ids,
)
from barolake.weather.readings import READING_KEY
from barolake.weather.rules import HOURLY, Schedule
from barolake.weather.tables import MEASURES, read_table
from barolake.weather.workspace import BRONZE_HOUR_PARTITIONS, Workspace

_HOUR_COLUMNS = (*READING_KEY, *BRONZE_HOUR_PARTITIONS, *MEASURES)


def ingest_current_to_bronze(
    spark: SparkSession, tables_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Overwrite each returned location's snapshots with its latest run; return the full table."""
    work = work or Workspace.fresh(spark)
    existing = read_table(spark, tables_dir, "bronze_current")
    bronze = work.bronze_current().create_if_absent(existing)
    land_snapshots(
        work, read_responses(spark, tables_dir, CURRENT_ENDPOINT), run_by_run=True
    )
    return bronze.read().select(*_origin(), *existing.drop("landing_id").columns)


def ingest_history_to_bronze(
    spark: SparkSession,
    tables_dir: str,
    work: Workspace | None = None,
    schedule: Schedule = HOURLY,
) -> DataFrame:
    """Ingest all pending hourly rows after the watermark and return them with the new watermark."""
    work = work or Workspace.fresh(spark)
    old_watermark = open_watermarks(work, tables_dir).get(HISTORY_DATASET)
    new_watermark = land_hours(
        work,
        read_responses(spark, tables_dir, HISTORY_ENDPOINT),
        old_watermark,
        schedule,
    )
    ingested = work.bronze_history().read_since(old_watermark.value.date())
    return ingested.filter(
        F.col("mark_before") == time_literal(old_watermark.value)
    ).select(
        *HOUR_ID,
        *_HOUR_COLUMNS,
        "condition_text",
        time_literal(new_watermark.value).alias("new_mark")
    )


def extend_bronze_history(
    spark: SparkSession,
    tables_dir: str,
    work: Workspace | None = None,
    schedule: Schedule = HOURLY,
) -> DataFrame:
    """Append pending rows to bronze history with the next landing IDs and return the full table.

    Use this to migrate an existing history into a lake, so that reports can run on its tables.
    """
    work = work or Workspace.fresh(spark)
    watermark = open_watermarks(work, tables_dir).get(HISTORY_DATASET)
    work.bronze_history().create_if_absent(
        read_table(spark, tables_dir, "bronze_history")
    )
    land_hours(
        work, read_responses(spark, tables_dir, HISTORY_ENDPOINT), watermark, schedule
    )
    return read_table(spark, work.tables_dir, "bronze_history")


def ingest_history_run_by_run(
    spark: SparkSession,
    tables_dir: str,
    work: Workspace | None = None,
    schedule: Schedule = HOURLY,
    rehearse_restart: bool = True,
) -> DataFrame:
    """Ingest pending runs in time order, each starting from the previous run's watermark.

    With ``rehearse_restart``, the job first simulates a crash between a write and its watermark
    update, then resumes from the persisted state. The result is the same either way.
    """
    work = work or Workspace.fresh(spark)
    open_watermarks(work, tables_dir)
    responses = read_responses(spark, tables_dir, HISTORY_ENDPOINT)
    with staged(
        parse_hours_and_failures(responses, schedule), partition_by=["run_utc"]
    ) as parsed:
        work.set_aside(HISTORY_DATASET, parsed.filter(~succeeded()))
        if rehearse_restart:
            next(ingest_pending_runs(work, parsed), None)
        for _ in ingest_pending_runs(work, parsed):
            pass
    ingested = work.bronze_history().read().filter(F.col("mark_before").isNotNull())
    return ingested.select(*HOUR_ID, "run_utc", "mark_before", *READING_KEY, *MEASURES)


def ingest_pending_runs(work: Workspace, hours: DataFrame) -> Iterator[datetime]:
    """Ingest each run's in-window rows, yielding ``run_utc`` between write and watermark update."""
    watermarks = work.marks()
    watermark = watermarks.get(HISTORY_DATASET)
    # Only one row per pending run is collected to the driver.
    for run_utc, latest_hour in sorted(
        hours.groupBy("run_utc").agg(F.max("hour_time")).collect()
    ):
        if latest_hour is None or latest_hour <= watermark.value:
            continue
        batch = hours.filter(F.col("run_utc") == time_literal(run_utc))
        append_hours(
            work,
            batch.filter(F.col("hour_time") > time_literal(watermark.value)),
            watermark,
        )
        yield run_utc
        watermark = watermarks.advance(watermark, latest_hour)


def replace_hour_partitions(
    spark: SparkSession,
    tables_dir: str,
    work: Workspace | None = None,
    schedule: Schedule = HOURLY,
) -> DataFrame:
    """Overwrite hourly bronze partitions with each run's in-window rows and return the full table.

    When several runs cover the same hour, only the latest is written, as it would replace the rest.
    """
    work = work or Workspace.fresh(spark)
    bronze = work.bronze_history().create_if_absent(
        read_table(spark, tables_dir, "bronze_history")
    )
    hours = window_hours(read_responses(spark, tables_dir, HISTORY_ENDPOINT), schedule)
    with staged(bronze.conform(hours).dropDuplicates(list(HOUR_ID))) as deduplicated:
        latest_batches = latest_batch_per_key(
            deduplicated, BRONZE_HOUR_PARTITIONS, "run_utc"
        )
        write_hours_with_ids(work, latest_batches, bronze.replace_partitions)
    return bronze.read().select(*_origin(), *_HOUR_COLUMNS)


def _origin() -> list[Column]:
    return [
        F.coalesce("request_id", "landing_id").alias("source_id"),
        F.col("request_id").isNotNull().alias("is_new"),
    ]
