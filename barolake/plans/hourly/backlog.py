"""Process the backlog of pending runs against an already populated lake and warehouse."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barolake.functions.clock import time_literal
from barolake.scratch import staged
from barolake.session import run_concurrently
from barolake.sources.lake import LakeTable
from barolake.sources.warehouse import WarehouseTable
from barolake.weather.documents import (
    HISTORY_ENDPOINT,
    parse_hours_and_failures,
    read_responses,
    succeeded,
)
from barolake.weather.layers import (
    HISTORY_DATASET,
    append_hours,
    latest_clean,
    open_watermarks,
    open_warehouse,
    refresh_latest_readings,
)
from barolake.weather.rules import HISTORY, HOURLY, Schedule
from barolake.weather.tables import read_table
from barolake.weather.workspace import Workspace


def catch_up_lake_and_warehouse(
    spark: SparkSession,
    tables_dir: str,
    work: Workspace | None = None,
    schedule: Schedule = HOURLY,
    rehearse_restart: bool = True,
) -> DataFrame:
    """Land each pending run's hour, refresh silver and load the warehouse; return the loaded rows.

    A run appends every location's latest reading even if it landed nothing. With
    ``rehearse_restart``, the job simulates an interruption between landing and loading, then
    resumes from persisted state. The result is the same either way.
    """
    work = work or Workspace.fresh(spark)
    existing_history_df = read_table(spark, tables_dir, "bronze_history")
    warehouse_table, bronze_table, _ = run_concurrently(
        spark,
        lambda: open_warehouse(work, tables_dir, "warehouse_history"),
        lambda: work.bronze_history().create_if_absent(existing_history_df),
        lambda: open_watermarks(work, tables_dir),
    )
    work.latest_readings().create_if_absent(latest_clean(bronze_table.read(), HISTORY))

    responses_df = read_responses(spark, tables_dir, HISTORY_ENDPOINT)
    # Only one row per pending run is collected to the driver.
    run_times = sorted(
        run_utc for (run_utc,) in responses_df.select("run_utc").distinct().collect()
    )
    with staged(
        parse_hours_and_failures(responses_df, schedule), partition_by=["run_utc"]
    ) as parsed_df:
        work.set_aside(HISTORY_DATASET, parsed_df.filter(~succeeded()))
        if rehearse_restart:
            next(land_and_load(work, warehouse_table, parsed_df, run_times), None)
        for _ in land_and_load(work, warehouse_table, parsed_df, run_times):
            pass
    return _loaded_rows(work, warehouse_table)


def land_and_load(
    work: Workspace,
    table: WarehouseTable,
    hours_df: DataFrame,
    run_times: list[datetime],
) -> Iterator[datetime]:
    """Process the runs not yet loaded, yielding each run time between landing and loading.

    Before each load, the run is logged with the table's last ID. A load is a single commit, so
    after an interruption the table's last ID shows whether it completed.
    """
    watermarks = work.marks()
    load_log = _load_log(work)
    watermark = watermarks.get(HISTORY_DATASET)
    if last_load := load_log.read().orderBy(F.desc("run_utc")).first():
        is_loaded = table.last_id() > last_load.id_before
        run_times = [
            run
            for run in run_times
            if run > last_load.run_utc or run == last_load.run_utc and not is_loaded
        ]
    latest_hour_by_run = dict(
        hours_df.groupBy("run_utc").agg(F.max("hour_time")).collect()
    )

    for run_utc in run_times:
        run_df = hours_df.filter(
            (F.col("run_utc") == time_literal(run_utc)) & succeeded()
        )
        latest_hour = latest_hour_by_run.get(run_utc)
        if latest_hour and latest_hour > watermark.value:
            append_hours(
                work,
                run_df.filter(F.col("hour_time") > time_literal(watermark.value)),
                watermark,
            )
            watermark = watermarks.advance(watermark, latest_hour)
        yield run_utc

        if latest_hour:
            fetched_df = (
                work.bronze_history()
                .read_partitions_of(run_df)
                .dropna(subset="request_id")
            )
            refresh_latest_readings(work, latest_clean(fetched_df, HISTORY))
        log_entry = {
            "run_utc": time_literal(run_utc),
            "id_before": F.lit(table.last_id()),
        }
        load_log.append(work.spark.range(1, numPartitions=1).withColumns(log_entry))
        table.load(work.latest_readings().read(), order=[HISTORY.key])


def _load_log(work: Workspace) -> LakeTable:
    return work.table(
        "state/loads", {"run_utc": "timestamp_ntz", "id_before": "bigint"}, []
    )


def _loaded_rows(work: Workspace, table: WarehouseTable) -> DataFrame:
    """Return the rows of all logged loads, attributing each to a run by its ID range."""
    log_entries = sorted(_load_log(work).read().collect(), reverse=True)
    cases = [
        f"WHEN id > {id_before} THEN '{run_utc}'" for run_utc, id_before in log_entries
    ]
    run_utc = F.expr(f"CASE {' '.join(cases)} END" if cases else "NULL").cast(
        "timestamp_ntz"
    )
    loaded_df = table.read().filter(
        F.col("id") > (log_entries[-1].id_before if log_entries else None)
    )
    return loaded_df.select(
        run_utc.alias("run_utc"), *dict.fromkeys([HISTORY.key, *table.schema])
    )
