"""Plan weather service requests, send them, and land the responses."""

import math
from collections.abc import Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barolake.functions.clock import time_literal
from barolake.operators.joins import union_with_source
from barolake.operators.numbering import number_rows
from barolake.scratch import staged
from barolake.session import run_concurrently
from barolake.sources.marks import find_watermark
from barolake.sources.service import Service, fetch
from barolake.weather.documents import (
    CURRENT_ENDPOINT,
    HISTORY_ENDPOINT,
    RESPONSE_TABLES,
    parse_responses,
    succeeded,
)
from barolake.weather.layers import HISTORY_DATASET
from barolake.weather.rules import HOURLY, Schedule
from barolake.weather.tables import read_table
from barolake.weather.workspace import Workspace


def plan_requests(
    spark: SparkSession, tables_dir: str, schedule: Schedule = HOURLY
) -> DataFrame:
    """Plan the requests for every run whose window ends after the watermark."""
    watermark = find_watermark(
        read_table(spark, tables_dir, "ingest_marks"), HISTORY_DATASET
    )
    runs_df = read_table(spark, tables_dir, "ingest_runs").select("run_utc")
    pending_df = runs_df.filter(
        schedule.window_end(F.col("run_utc")) > time_literal(watermark.value)
    )
    # Safe to collect: about one run per hour since the watermark, regardless of location count.
    run_times = [run.run_utc for run in pending_df.collect()]
    return build_requests(
        read_table(spark, tables_dir, "tracked_locations"), run_times, schedule
    )


def fetch_live_service(
    spark: SparkSession,
    tables_dir: str,
    service: Service,
    work: Workspace | None = None,
    schedule: Schedule = HOURLY,
) -> DataFrame:
    """Log a run, then land current conditions and today's history for all tracked locations."""
    work = work or Workspace.fresh(spark)
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    locations_df = read_table(spark, tables_dir, "tracked_locations")
    work.runs().append(
        spark.range(1, numPartitions=1).select(time_literal(now).alias("run_utc"))
    )
    return fetch_run(work, locations_df, service, now, schedule)


def build_requests(
    locations_df: DataFrame, run_times: Sequence[datetime], schedule: Schedule = HOURLY
) -> DataFrame:
    """Build requests per run and location: current conditions, then each window date's history."""
    run_times_sql = ", ".join(f"'{run_time.isoformat()}'" for run_time in run_times)
    run_utc = F.col("run_utc")
    dates = F.array_prepend(schedule.dates(run_utc), F.lit(None).cast("date"))
    endpoint = F.when(F.col("dt").isNull(), CURRENT_ENDPOINT).otherwise(
        HISTORY_ENDPOINT
    )
    return (
        locations_df.withColumn(
            "run_utc",
            F.explode(F.expr(f"array({run_times_sql})::array<timestamp_ntz>")),
        )
        .select("*", F.posexplode(dates).alias("request_no", "dt"))
        .select(
            "run_utc",
            "location_id",
            "request_no",
            endpoint.alias("endpoint"),
            *(name for name in locations_df.columns if name != "location_id"),
            "dt",
            schedule.window_start(run_utc).alias("window_start"),
            schedule.window_end(run_utc).alias("window_end"),
        )
    )


def fetch_run(
    work: Workspace,
    locations_df: DataFrame,
    service: Service,
    run_utc: datetime,
    schedule: Schedule = HOURLY,
) -> DataFrame:
    """Send one run's requests with new request IDs and report the outcome of each."""
    id_tracker = work.last_id("requests")
    last_id = id_tracker.get(partial(read_landed, work), "request_id")
    planned_df = build_requests(locations_df, [run_utc], schedule)
    requests_df = number_rows(
        planned_df, ["location_id", "request_no"], "request_id", last_id + 1
    )
    with id_tracker.moving_to(last_id + requests_df.count()):
        fetch_and_land_responses(work, requests_df, service)
    return build_fetch_report(
        read_landed(work, requests_df).filter(F.col("request_id") > last_id)
    )


def fetch_and_land_responses(
    work: Workspace, requests_df: DataFrame, service: Service
) -> None:
    """Fetch and land the missing responses for ``requests_df``, whose rows must be distinct.

    Each batch lands before the next is sent, so an interruption or a lost task repeats few calls.
    """
    landed_keys_df = read_landed(work, requests_df).select("endpoint", "request_id")
    with staged(
        requests_df.join(landed_keys_df, landed_keys_df.columns, "left_anti")
    ) as pending_df:
        n_batches = math.ceil(pending_df.count() / service.requests_per_wave)
        for batch_index in range(n_batches):
            in_batch = F.pmod(F.xxhash64("request_id"), F.lit(n_batches)) == batch_index
            _fetch_and_land_batch(work, pending_df.filter(in_batch), service)


def _fetch_and_land_batch(
    work: Workspace, requests_df: DataFrame, service: Service
) -> None:
    with staged(fetch(requests_df, service)) as responses_df:

        def land_responses(endpoint: str) -> None:
            endpoint_df = responses_df.filter(F.col("endpoint") == endpoint)
            work.landing(RESPONSE_TABLES[endpoint]).append(endpoint_df)

        run_concurrently(
            work.spark,
            lambda: land_responses(CURRENT_ENDPOINT),
            lambda: land_responses(HISTORY_ENDPOINT),
        )


def read_landed(work: Workspace, near: DataFrame | None = None) -> DataFrame:
    """Read landed responses with their ``endpoint``, optionally only for run dates in ``near``."""
    landing_tables = {
        endpoint: work.landing(table) for endpoint, table in RESPONSE_TABLES.items()
    }
    responses_by_endpoint = {
        endpoint: (
            landing_table.read()
            if near is None
            else landing_table.read_partitions_of(near)
        )
        for endpoint, landing_table in landing_tables.items()
    }
    return union_with_source(responses_by_endpoint, label="endpoint")


def build_fetch_report(responses_df: DataFrame) -> DataFrame:
    """Return each request with its outcome and, if that is ``ok``, its response body."""
    document_text = F.when(succeeded(), F.col("body")).alias("document_text")
    return parse_responses(responses_df).select(
        "endpoint", "request_id", "q", "dt", "http_status", "outcome", document_text
    )
