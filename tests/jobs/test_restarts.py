"""Test idempotency and failure recovery by rerunning jobs in the same workspace."""

from dataclasses import replace

import pytest

from barolake.plans.bronze import ingest, upkeep
from barolake.plans.corrections import merges
from barolake.plans.equivalents import load_equivalent_sql
from barolake.plans.extracts.sql_tables import extract_table_incremental
from barolake.plans.fetching.requests import plan_requests
from barolake.plans.hourly.backlog import catch_up_lake_and_warehouse
from barolake.plans.hourly.end_to_end import weather_run_end_to_end
from barolake.plans.silver import dimension, latest, migration
from barolake.plans.warehouse import loads
from barolake.sources.lake import LakeTable
from barolake.sources.marks import MarkStore, UnknownDatasetError
from barolake.sources.warehouse import CatalogTable, NamedTable
from barolake.weather.workspace import Workspace
from tests.builders import at, make_history_watermark, history_response, write_tables
from tests.comparison import assert_same_rows, assert_same_table, query_duckdb
from tests.stops import stopping_at


def assert_as_if_run_once(spark, job, tables_dir, work):
    assert_same_table(
        job(spark, tables_dir, work), query_duckdb(tables_dir, load_equivalent_sql(job))
    )


@pytest.mark.parametrize(
    "job",
    [
        ingest.ingest_current_to_bronze,
        ingest.extend_bronze_history,
        ingest.replace_hour_partitions,
        upkeep.compact_bronze_history,
        upkeep.archive_bronze_history,
        latest.build_silver_current,
        latest.build_silver_history,
        migration.migrate_source_to_history,
        dimension.location_versions,
    ],
)
def test_job_is_idempotent(spark, awkward_dir, work, job):
    job(spark, awkward_dir, work)
    assert_as_if_run_once(spark, job, awkward_dir, work)


@pytest.mark.parametrize("job", [merges.upsert_readings, merges.backfill_history_days])
def test_merge_retried_after_failure_produces_same_measures(
    spark, awkward_dir, work, job
):
    with stopping_at(LakeTable, "_overwrite"):
        job(spark, awkward_dir, work)
    result_df = job(spark, awkward_dir, work).drop("change_kind")
    expected = query_duckdb(awkward_dir, load_equivalent_sql(job)).drop_columns(
        "change_kind"
    )
    assert_same_table(result_df, expected)


@pytest.mark.parametrize(
    ("job", "stop"),
    [
        (ingest.ingest_history_to_bronze, (MarkStore, "advance")),
        (extract_table_incremental, (MarkStore, "advance")),
        (extract_table_incremental, (LakeTable, "replace_partitions")),
    ],
)
def test_incremental_load_writes_exactly_once(spark, awkward_dir, work, job, stop):
    with stopping_at(*stop):
        job(spark, awkward_dir, work)
    assert_as_if_run_once(spark, job, awkward_dir, work)
    assert job(spark, awkward_dir, work).isEmpty()


def test_pending_runs_resume_after_partial_ingest(spark, awkward_dir, work):
    with stopping_at(MarkStore, "advance", call_no=3):
        ingest.ingest_history_run_by_run(
            spark, awkward_dir, work, rehearse_restart=False
        )
    assert_as_if_run_once(spark, ingest.ingest_history_run_by_run, awkward_dir, work)


def test_restarted_load_appends_no_duplicates(spark, small_dir, work):
    with stopping_at(CatalogTable, "append", call_no=2):
        loads.load_missing_history(spark, small_dir, work, rehearse_restart=False)
    expected = query_duckdb(small_dir, load_equivalent_sql(loads.load_missing_history))
    assert (
        0
        < loads.load_missing_history(spark, small_dir, work).count()
        < expected.num_rows
    )
    assert loads.load_missing_history(spark, small_dir, work).isEmpty()
    stored_df = work.warehouse_table("warehouse_history").read()
    appended_df = stored_df.filter(stored_df.id >= min(expected["id"].to_pylist()))
    assert_same_table(appended_df.select(expected.column_names), expected)


def test_archiving_recovers_from_failure_before_and_during_delete(
    spark, awkward_dir, work
):
    for method_name in ("remove_keys", "_overwrite_with_nothing"):
        with stopping_at(LakeTable, method_name):
            upkeep.archive_bronze_history(spark, awkward_dir, work)
    assert_as_if_run_once(spark, upkeep.archive_bronze_history, awkward_dir, work)


def test_catch_up_loads_each_run_once_into_named_table(spark, tmp_path, work):
    work = replace(work, targets={"warehouse_history": "mart.caught_up"})
    pending_responses = [
        history_response(n, name, at(n), n) for n, name in enumerate("ABA", start=4)
    ]
    tables_dir = write_tables(
        tmp_path,
        ingest_marks=make_history_watermark(at(0)),
        history_responses=pending_responses,
    )
    for failure_point in [(NamedTable, "append", 2), (NamedTable, "_read_dates")]:
        with stopping_at(*failure_point):
            catch_up_lake_and_warehouse(spark, tables_dir, work, rehearse_restart=False)
    assert_as_if_run_once(spark, catch_up_lake_and_warehouse, tables_dir, work)
    assert_same_rows(
        spark.table("mart.caught_up").select("id", "location_name", "obs_hour"),
        [(1, "A", 4), (2, "A", 4), (3, "B", 5), (4, "A", 6), (5, "B", 5)],
    )


def test_hourly_job_recovers_from_failure_at_every_stage(spark, small_dir, work):
    failure_points = [
        (MarkStore, "advance"),
        (CatalogTable, "append"),
        (Workspace, "new_edition"),
    ]
    for failure_point in failure_points:
        with stopping_at(*failure_point):
            weather_run_end_to_end(spark, small_dir, work)
    assert_as_if_run_once(spark, weather_run_end_to_end, small_dir, work)

    baseline_work = replace(work, root=work.path("undisturbed"))
    weather_run_end_to_end(spark, small_dir, baseline_work)
    for get_table in (
        Workspace.bronze_current,
        Workspace.bronze_history,
        lambda workspace: workspace.warehouse_table("warehouse_current"),
        lambda workspace: workspace.warehouse_table("warehouse_history"),
    ):
        assert_same_rows(
            get_table(work).read(), get_table(baseline_work).read().collect()
        )


@pytest.mark.parametrize(
    "job", [plan_requests, ingest.ingest_history_to_bronze, weather_run_end_to_end]
)
def test_missing_watermark_raises(spark, tmp_path, job):
    with pytest.raises(UnknownDatasetError):
        job(spark, write_tables(tmp_path))
