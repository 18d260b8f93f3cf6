"""Process landed responses through bronze and silver into the warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barolake.functions.clock import time_literal
from barolake.operators.cleaning import DatasetSpec, conform
from barolake.operators.joins import union_with_source
from barolake.operators.profile import column_profile
from barolake.plans.fetching.requests import fetch_live_service
from barolake.scratch import staged
from barolake.session import run_concurrently
from barolake.sources.marks import Watermark
from barolake.sources.service import Service
from barolake.weather.documents import RESPONSE_TABLES, read_responses
from barolake.weather.layers import (
    HISTORY_DATASET,
    land_hours,
    land_snapshots,
    latest_clean,
    open_watermarks,
    refresh_latest_readings,
    write_silver_current,
)
from barolake.weather.rules import CURRENT, HISTORY, HOURLY, Schedule
from barolake.weather.workspace import Workspace

PUBLISHED_DATASET = "published_history"


def weather_run_end_to_end(
    spark: SparkSession,
    tables_dir: str,
    work: Workspace | None = None,
    schedule: Schedule = HOURLY,
) -> DataFrame:
    """Run the hourly job on recorded responses; return each location's conditions and reading."""
    work = work or Workspace.fresh(spark)
    watermark = open_watermarks(work, tables_dir).get(HISTORY_DATASET)
    current_df, history_df = (
        read_responses(spark, tables_dir, endpoint) for endpoint in RESPONSE_TABLES
    )
    return run_hourly(work, current_df, history_df, watermark, schedule)


def weather_run_live(
    spark: SparkSession,
    tables_dir: str,
    service: Service,
    work: Workspace | None = None,
    schedule: Schedule = HOURLY,
) -> DataFrame:
    """Fetch all tracked locations now, then run the hourly job on responses not yet ingested.

    Afterwards the reports can run on ``work.tables_dir``.
    """
    work = work or Workspace.fresh(spark)
    watermark = open_watermarks(work, tables_dir).get(HISTORY_DATASET)
    fetch_live_service(spark, tables_dir, service, work, schedule)
    # Also include responses from earlier runs that stopped before advancing the watermark.
    since = schedule.first_run_reaching(watermark.value)
    current_df, history_df = (
        work.landing(table)
        .read_since(since.date())
        .filter(F.col("run_utc") >= time_literal(since))
        for table in RESPONSE_TABLES.values()
    )
    return run_hourly(work, current_df, history_df, watermark, schedule)


def run_hourly(
    work: Workspace,
    current_df: DataFrame,
    history_df: DataFrame,
    watermark: Watermark,
    schedule: Schedule = HOURLY,
) -> DataFrame:
    """Process one batch of responses through bronze and silver into the warehouse.

    The two datasets are independent and run concurrently. Restarting after an interruption at any
    stage neither loses nor duplicates rows in the lake or the warehouse. Row and null counts
    before cleaning, after cleaning and after loading are written under ``reports``.
    """
    conditions_df, readings_df = run_concurrently(
        work.spark,
        lambda: _run_current(work, current_df),
        lambda: _run_history(work, history_df, watermark, schedule),
    )
    return conditions_df.join(readings_df, "location_name", "full")


def _run_current(work: Workspace, responses_df: DataFrame) -> DataFrame:
    land_snapshots(work, responses_df, run_by_run=False)
    bronze_df = work.bronze_current().read()
    latest_df = write_silver_current(work, latest_clean(bronze_df, CURRENT))
    _publish(work, "current", CURRENT, bronze_df, latest_df)
    return latest_df


def _run_history(
    work: Workspace, responses_df: DataFrame, watermark: Watermark, schedule: Schedule
) -> DataFrame:
    """Land and publish history. A separate publish watermark avoids rereading earlier days."""
    watermarks = work.marks()
    landed_watermark, published_watermark = run_concurrently(
        work.spark,
        lambda: land_hours(work, responses_df, watermark, schedule),
        lambda: watermarks.get_or_earliest(PUBLISHED_DATASET, "hour_time"),
    )
    bronze_table = work.bronze_history()
    # Rows with a null date can only come from the initial load, so the first run reads everything.
    is_first_run = published_watermark.value == datetime.min
    bronze_df = (
        bronze_table.read()
        if is_first_run
        else bronze_table.read_since(published_watermark.value.date())
    )
    with staged(latest_clean(bronze_df, HISTORY, then_by=["hour_time"])) as latest_df:
        readings_df, *_ = run_concurrently(
            work.spark,
            lambda: refresh_latest_readings(work, latest_df),
            lambda: work.silver_history().replace_partitions(latest_df),
            lambda: _publish(work, "history", HISTORY, bronze_df, latest_df),
        )
    watermarks.advance(published_watermark, landed_watermark.value)
    return readings_df


def _publish(
    work: Workspace,
    dataset: str,
    spec: DatasetSpec,
    bronze_df: DataFrame,
    latest_df: DataFrame,
) -> None:
    """Load the rows missing from the warehouse, read them back and report each stage's counts."""
    table = work.warehouse_table(f"warehouse_{dataset}").create_if_absent()
    loaded_df = table.load(table.lacks(latest_df, spec.identity), order=[spec.key])
    stages = {
        "bronze": conform(bronze_df, spec),
        "silver": latest_df,
        "warehouse": loaded_df,
    }
    counts_df = union_with_source(
        {stage: column_profile(df) for stage, df in stages.items()}, label="stage"
    )
    counts_df.write.parquet(work.new_edition(f"reports/{dataset}_counts"))
