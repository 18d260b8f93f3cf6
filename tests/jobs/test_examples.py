"""Test jobs on small inputs against hand-computed expected results."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barolake.plans.bronze.ingest import extend_bronze_history
from barolake.plans.bronze.upkeep import archive_bronze_history
from barolake.plans.corrections.repairs import (
    fill_gaps_from_neighbours,
    plan_gap_requests,
)
from barolake.plans.corrections.revisions import compare_endpoints
from barolake.plans.extracts.catalog import audit_source_catalog
from barolake.plans.fetching.coverage import fetch_outcomes_by_run
from barolake.plans.quality.validation import (
    quarantine_responses,
    validate_reading_ranges,
)
from barolake.plans.silver.latest import build_silver_history
from barolake.plans.warehouse.comparisons import resolve_warehouse_defaults
from barolake.plans.warehouse.loads import dedupe_warehouse_history, load_missing
from barolake.sources.lake import LakeTable, IncompleteWriteError
from barolake.weather.tables import read_table
from tests.builders import (
    at,
    current_response,
    make_history_watermark,
    history_response,
    make_response,
    run_time_for_hour,
    write_tables,
)
from tests.comparison import assert_same_rows
from tests.stops import stopping_at


def make_bronze_hours(*readings: tuple) -> list[dict]:
    """Build bronze rows from (name, time, temperature) tuples, with sequential landing IDs."""
    return [
        {
            "landing_id": landing_id,
            "run_utc": run_time_for_hour(time),
            "location_name": name,
            "hour_time": time,
            "update_date": time.date(),
            "update_hour": time.hour,
            "temp_c": temp_c,
        }
        for landing_id, (name, time, temp_c) in enumerate(readings, start=1)
    ]


def test_reports_query_resolving_to_two_location_names(spark, tmp_path):
    off_hour_response = current_response(1, "Córdoba", at(5.25), "Mist") | {
        "run_utc": run_time_for_hour(at(5))
    }
    tables_dir = write_tables(
        tmp_path,
        current_responses=[
            off_hour_response,
            current_response(2, "Córdoba", at(6), "Mist"),
        ],
        history_responses=[
            history_response(3, "Cordova", at(5), 1.5),
            history_response(4, "Córdoba", at(9), 5.0)
            | {"run_utc": run_time_for_hour(at(6))},
        ],
    )
    assert_same_rows(
        compare_endpoints(spark, tables_dir),
        [
            (1, "Córdoba", "Cordova", False, 1, 1, 3.5, 3.5, 3.5),
            (1, "Córdoba", "Córdoba", True, 1, 0, None, None, None),
        ],
    )


def test_catalog_audit_finds_duplicate_keys_type_mismatches_and_missing_tables(
    spark, tmp_path
):
    column_specs = [
        ("towns", "id", "BIGINT"),
        ("towns", "size", "INTEGER"),
        ("vanished", "id", "BIGINT"),
    ]
    catalog = [
        {"table_name": table, "column_name": column, "sql_type": sql_type}
        | {"is_primary_key": column == "id", "is_nullable": column != "id"}
        for table, column, sql_type in column_specs
    ]
    tables_dir = write_tables(tmp_path, source_catalog=catalog)
    towns = {"id": [1, 1, 1, 2, None], "size": ["7", "big", "1.5", "3000000000", None]}
    pq.write_table(pa.table(towns), tmp_path / "towns.parquet")
    assert_same_rows(
        audit_source_catalog(spark, tables_dir),
        [
            ("towns", "id", "listed", 4, 1, 2),
            ("towns", "size", "listed", 4, 3, 0),
            ("vanished", "id", "gone", 0, 0, 0),
        ],
    )


def test_gaps_back_to_1900_are_requested_by_date_and_filled_from_neighbour(
    spark, tmp_path
):
    sparse_readings = [
        ("A", time, 0.0) for time in (datetime(1900, 1, 1, 20), at(2), at(5))
    ]
    tables_dir = write_tables(
        tmp_path,
        bronze_history=make_bronze_hours(
            *sparse_readings, ("B", at(2), 2.0), ("B", at(3), 3.0), ("B", at(4), 99.9)
        ),
        bronze_current=[
            {
                "landing_id": n,
                "location_name": name,
                "location_lat": 0.01 * n,
                "location_lon": 0.0,
            }
            for n, name in enumerate("AB")
        ],
        current_responses=[current_response(1, "A", at(5), "Mist")],
        tracked_locations=[{"location_id": 1, "q": "town a"}],
    )
    boundary_filter = "dt NOT BETWEEN '1900-01-03' AND '2025-03-08'"
    requests_df = plan_gap_requests(spark, tables_dir).filter(boundary_filter)
    n_missing = {date(1900, 1, 1): 3, date(1900, 1, 2): 24, date(2025, 3, 9): 4}
    assert_same_rows(
        requests_df, [("A", day, n, 1, "town a") for day, n in n_missing.items()]
    )
    assert_same_rows(
        fill_gaps_from_neighbours(spark, tables_dir), [("A", at(3), "B", 1112, 3.0)]
    )


def test_fetch_outcomes_are_counted_per_run_and_endpoint(spark, tmp_path):
    failure = make_response(1, at(4), None, http_status=None)
    other_responses = [
        make_response(2, at(4), {}),
        make_response(3, at(4), [], location_id=2),
    ]
    tables_dir = write_tables(
        tmp_path, current_responses=[failure, failure, *other_responses]
    )
    counts_df = fetch_outcomes_by_run(spark, tables_dir)
    assert_same_rows(counts_df, [(at(4), "current.json", 1, 1, 0, 1, 2, 1)])


def test_distinguishes_measured_minus_one_from_sentinel(spark, tmp_path):
    measures = {
        "temp_c": -1.0,
        "pressure_mb": 1000.0,
        "precip_mm": 0.0,
        "humidity": 50.0,
    }
    warehouse_rows = [
        {"id": n, "location_name": "A", "obs_date": at(0), "obs_hour": n} | measures
        for n in (4, 5, 6)
    ]
    bronze_rows = make_bronze_hours(
        ("A", at(4), -1.0), ("A", at(5), 8.0), ("A", at(6), None)
    )
    tables_dir = write_tables(
        tmp_path, bronze_history=bronze_rows, warehouse_history=warehouse_rows
    )
    assert_same_rows(
        resolve_warehouse_defaults(spark, tables_dir).select(
            "id", "lake_value", "verdict"
        ),
        [(4, -1.0, "measured"), (5, 8.0, "recoverable"), (6, None, "missing")],
    )


def test_pending_hours_continue_existing_landing_id_sequence(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path,
        bronze_history=make_bronze_hours(("A", at(3), 3.0), ("A", at(4), 4.0)),
        ingest_marks=make_history_watermark(at(4)),
        history_responses=[
            history_response(70 + n, "A", at(n), 10 * n) for n in (4, 5, 6)
        ],
    )
    extended_df = extend_bronze_history(spark, tables_dir).select(
        "landing_id", "temp_c"
    )
    assert_same_rows(extended_df, [(1, 3.0), (2, 4.0), (3, 50.0), (4, 60.0)])


def test_silver_keeps_one_row_per_key_when_newer_hour_arrives(spark, tmp_path, work):
    readings = [("A", at(4), 4.0), ("B", at(3), 3.0), ("A", at(5), 5.0)]
    for available_readings in (readings[:2], readings):
        tables_dir = write_tables(
            tmp_path, bronze_history=make_bronze_hours(*available_readings)
        )
        silver_df = build_silver_history(spark, tables_dir, work)
    assert_same_rows(
        silver_df.select("location_name", "temp_c"), [("A", 5.0), ("B", 3.0)]
    )


def test_first_of_two_commits_loads_half_of_single_day(spark, tmp_path, work):
    tables_dir = write_tables(
        tmp_path,
        bronze_history=make_bronze_hours(*(("A", at(n), 0) for n in range(10))),
    )
    table = work.warehouse_table("warehouse_history").create_if_absent()
    next(
        load_missing(
            table, read_table(spark, tables_dir, "bronze_history"), n_commits=2
        )
    )
    assert_same_rows(
        table.read().select("id", "obs_hour"), [(n + 1, n) for n in range(5)]
    )


def test_deduplication_updates_stored_table(spark, tmp_path, work):
    warehouse_rows = [
        {"id": n, "location_name": name, "obs_date": at(0)}
        for n, name in enumerate("ABA")
    ]
    dedupe_warehouse_history(
        spark, write_tables(tmp_path, warehouse_history=warehouse_rows), work
    )
    stored_df = work.warehouse_table("warehouse_history").read()
    assert_same_rows(stored_df.select("id", "location_name"), [(0, "A"), (1, "B")])


def test_every_reading_is_written_as_accepted_or_quarantined(spark, tmp_path, work):
    bronze_rows = make_bronze_hours(
        ("A", at(4), 60.0), ("A", at(5), 60.5), ("A", at(6), None)
    )
    validate_reading_ranges(
        spark, write_tables(tmp_path, bronze_history=bronze_rows), work
    )
    (version_dir,) = Path(work.path("checked/readings")).iterdir()
    validated_df = spark.read.parquet(str(version_dir)).select("landing_id", "verdict")
    assert_same_rows(
        validated_df, [(1, "accepted"), (2, "quarantined"), (3, "accepted")]
    )


def test_empty_conditions_array_is_classified_as_no_data(spark, tmp_path):
    documents = [
        {"location": {"name": "A"}, "current": current} for current in ([], None, {})
    ]
    rows = [make_response(n, at(4), document) for n, document in enumerate(documents)]
    validated_df = quarantine_responses(
        spark, write_tables(tmp_path, current_responses=rows)
    )
    reasons = ["no_data", "no_data", "bad_time"]
    assert_same_rows(validated_df.select("request_id", "reason"), enumerate(reasons))


def test_archives_old_hours_except_latest_per_location(spark, tmp_path, work):
    bronze_rows = make_bronze_hours(
        *(("A", at(4, day), day) for day in (1, 2, 3, 9)), ("B", at(4, day=1), 0)
    )
    tables_dir = write_tables(tmp_path, bronze_history=[*bronze_rows, bronze_rows[0]])
    with stopping_at(LakeTable, "_overwrite_with_nothing"):
        archive_bronze_history(spark, tables_dir, work)
    with pytest.raises(IncompleteWriteError):
        read_table(spark, work.tables_dir, "bronze_history")

    recent_files = set(Path(work.bronze_history().path).glob("*-03-0[39]/*/*.parquet"))
    assert_same_rows(
        archive_bronze_history(spark, tables_dir, work).select(
            "landing_id", "stored_in"
        ),
        [
            (1, "archive"),
            (1, "archive"),
            (2, "archive"),
            *((n, "bronze") for n in (3, 4, 5)),
        ],
    )
    assert len(recent_files) == 2 and all(file.exists() for file in recent_files)
