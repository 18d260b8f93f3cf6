"""Test what jobs write to the lake and warehouse in addition to their return value."""

import json
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from barolake.plans.bronze.inferred import ingest_with_inferred_schema
from barolake.plans.bronze.ingest import ingest_current_to_bronze
from barolake.plans.bronze.upkeep import compact_bronze_history, scan_bronze_time_range
from barolake.plans.corrections.merges import update_readings_by_key, upsert_readings
from barolake.plans.extracts.exports import export_sorted_snapshots
from barolake.plans.fetching.coverage import audit_run_windows
from barolake.plans.fetching.requests import (
    fetch_live_service,
    fetch_run,
    fetch_and_land_responses,
    read_landed,
)
from barolake.plans.hourly.end_to_end import weather_run_end_to_end, weather_run_live
from barolake.plans.quality.validation import quarantine_responses
from barolake.plans.reports.daily import hottest_locations_by_day
from barolake.plans.silver.latest import clean_nulls_in_affected_runs
from barolake.plans.warehouse.comparisons import latest_weather_board
from barolake.sources.service import Service
from tests.builders import (
    at,
    current_response,
    make_history_watermark,
    history_response,
    make_response,
    write_rows,
    write_tables,
)
from tests.comparison import assert_same_rows
from tests.stops import damaged

LOCATIONS = [{"location_id": 1, "q": "A"}, {"location_id": 2, "q": "nowhere"}]


def get_single_version_path(work, name: str) -> str:
    (version_dir,) = Path(work.path(name)).iterdir()
    return str(version_dir)


def make_fake_service() -> Service:
    def handle_request(request):
        if request.params["q"] == "nowhere":
            return 400, "{}"
        hours = [
            {"time": f"{request.params.get('dt')} {n}:00", "temp_c": 7}
            for n in range(24)
        ]
        location = {"name": request.params["q"], "region": "R", "country": "C"}
        forecast = {"forecastday": [{"hour": hours}]}
        return 200, json.dumps({"location": location, "forecast": forecast})

    return Service(
        "https://weather.invalid",
        "made-up-token",
        connections=2,
        transport=handle_request,
    )


def test_export_is_globally_sorted_in_filename_order(spark, medium_dir, work):
    n_rows = export_sorted_snapshots(spark, medium_dir, work).count()
    files = sorted(
        Path(get_single_version_path(work, "exports/snapshots")).glob("*.parquet")
    )
    positions = [
        n for file in files for n in pq.read_table(file)["sort_pos"].to_pylist()
    ]
    assert len(files) > 1
    assert positions == list(range(1, n_rows + 1))


def test_compaction_does_not_increase_file_count(spark, awkward_dir, work):
    scan_bronze_time_range(spark, awkward_dir, work)
    table_dir = Path(work.bronze_history().path)
    n_files_before = len(list(table_dir.rglob("*.parquet")))
    compact_bronze_history(spark, awkward_dir, work)
    assert len(list(table_dir.rglob("*.parquet"))) <= n_files_before


def test_valid_and_invalid_responses_preserve_raw_body(spark, tmp_path, work):
    valid = current_response(1, "A", at(1), "Mist")
    invalid = make_response(2, at(4), [])
    tables_dir = write_tables(
        tmp_path, current_responses=[valid, valid, invalid, invalid]
    )
    quarantine_responses(spark, tables_dir, work)
    ingest_current_to_bronze(spark, tables_dir, work)

    validated_df = spark.read.parquet(
        get_single_version_path(work, "checked/responses")
    )
    assert_same_rows(
        validated_df.select("verdict", "body", "reason"),
        [("accepted", valid["body"], None), ("quarantined", "[]", "not_json")],
    )
    assert_same_rows(work.bronze_current().read().select("body"), [(valid["body"],)])
    rejected_df = spark.read.parquet(work.path("set_aside/current_responses"))
    assert_same_rows(rejected_df.select("body", "outcome"), [("[]", "not_json")])


def test_ambiguous_and_null_key_updates_are_quarantined(spark, tmp_path, work):
    keys = [("A", at(1)), ("A", at(1)), ("B", at(1)), (None, at(1))]
    updates = [
        {"update_id": n, "location_name": name, "hour_time": time}
        for n, (name, time) in enumerate(keys)
    ]
    tables_dir = write_tables(tmp_path, reading_updates=updates)
    update_readings_by_key(spark, tables_dir, work)
    upsert_readings(spark, tables_dir, work)
    for name, ids in {"ambiguous_updates": [0, 1], "keyless_updates": [3]}.items():
        rejected_df = spark.read.parquet(work.path(f"set_aside/{name}"))
        assert_same_rows(rejected_df.select("update_id"), zip(ids))


def collect_non_null_fields(df) -> list[dict]:
    ordered_df = df.orderBy("request_id", "hour_pos").drop(
        "endpoint", "run_utc", "request_id"
    )
    return [
        {k: v for k, v in row.asDict().items() if v is not None}
        for row in ordered_df.collect()
    ]


def test_merges_schemas_across_runs(spark, tmp_path, work):
    documents = [
        (at(1), {"a": {"n": 1}, "mixed": 1.5, "never": None}),
        (at(2), {"a": {"n": 2.5}, "a__n": True}),
        (at(2), {"mixed": "n/a", "list": [1, {"b": 2}], "OBJECT<A>": "x"}),
        (at(2), []),
    ]
    rows = [make_response(n, *document) for n, document in enumerate(documents)]
    for pending_responses in (rows[:1], rows * 2):
        tables_dir = write_tables(tmp_path, current_responses=pending_responses)
        ingested_df = ingest_with_inferred_schema(spark, tables_dir, work)
    assert collect_non_null_fields(ingested_df) == [
        {"doc__a__n": 1.0, "doc__mixed": "1.5"},
        {"doc__a__n": 2.5, "doc__an_52172b33": True},
        {"doc__mixed": "n/a", "doc__list": '[1,{"b":2}]', "doc__objecta_6d3a6977": "x"},
    ]


def test_isolates_schema_mismatches_and_explodes_hours(spark, tmp_path):
    hours = [
        {"uv": 1, "serial": 2**53 + 1},
        {"uv": 2, "serial": 7},
        {"uv": "n/a", "rare": 0.5},
    ]
    tables_dir = write_tables(
        tmp_path,
        current_responses=[
            *(make_response(n, at(1), {"current": {"temp_c": 1.5}}) for n in (1, 2)),
            make_response(3, at(1), {"current": "n/a"}),
        ],
        history_responses=[
            make_response(4, at(1), {"forecast": {"forecastday": [{"hour": hours}]}})
        ],
    )
    assert collect_non_null_fields(
        ingest_with_inferred_schema(spark, tables_dir, max_columns=4)
    ) == [
        {"doc__current__temp_c": 1.5},
        {"doc__current__temp_c": 1.5},
        {"doc__current": "n/a"},
        {"hour_pos": 0, "hour__uv": 1, "hour__serial": 9007199254740993},
        {"hour_pos": 1, "hour__uv": 2, "hour__serial": 7},
        {"hour_pos": 2, "other_fields": '{"hour__rare":"0.5","hour__uv":"n/a"}'},
    ]


def test_consecutive_hourly_runs_load_into_sql_warehouse(
    spark, tmp_path, work, database
):
    work = replace(work, database=database)
    for n, names in enumerate(["AB", "A"], start=4):
        ids = {name: 10 * n + position for position, name in enumerate(names)}
        tables_dir = write_tables(
            tmp_path / str(n),
            ingest_marks=make_history_watermark(at(0)),
            current_responses=[
                current_response(ids[name], name, at(n), "Mist") for name in names
            ],
            history_responses=[
                history_response(ids[name], name, at(n), n) for name in names
            ],
        )
        board_df = weather_run_end_to_end(spark, tables_dir, work)
    assert_same_rows(
        board_df.select("location_name", "local_time", "temp_c"),
        [("A", at(5), 5.0), ("B", at(4), 4.0)],
    )
    warehouse_df = work.warehouse_table("warehouse_history").read()
    assert_same_rows(
        warehouse_df.select("id", "location_name", "obs_hour"),
        [(1, "A", 4), (2, "B", 4), (3, "A", 5)],
    )


def test_hourly_run_does_not_read_published_dates(spark, tmp_path, work):
    def run_pipeline(*location_days):
        rows = [
            history_response(day, name, at(4, day), day) for name, day in location_days
        ]
        tables = {
            "ingest_marks": make_history_watermark(at(0, day=1)),
            "history_responses": rows,
        }
        return weather_run_end_to_end(
            spark, write_tables(tmp_path / "input", **tables), work
        )

    run_pipeline(("A", 1), ("B", 2))
    with damaged(work.root, "2025-03-01") as files:
        assert {"tables", "silver", "warehouse"} <= {
            part for file in files for part in file.parts
        }
        board_df = run_pipeline(("B", 3))
        assert_same_rows(
            board_df.select("location_name", "temp_c"), [("A", 1.0), ("B", 3.0)]
        )
    warehouse_df = work.warehouse_table("warehouse_history").read()
    assert_same_rows(
        warehouse_df.select("id", "temp_c"), [(1, 1.0), (2, 2.0), (3, 3.0)]
    )
    bronze_df = work.bronze_history().read()
    assert_same_rows(
        bronze_df.select("landing_id", "temp_c"), [(1, 1.0), (2, 2.0), (3, 3.0)]
    )


def test_fetch_writes_in_batches_without_reading_earlier_dates(spark, work):
    locations_df = spark.createDataFrame(LOCATIONS)
    fetch_run(work, locations_df, make_fake_service(), at(12, day=1))
    with damaged(work.root, "2025-03-01"):
        batched_service = replace(make_fake_service(), requests_per_wave=2)
        report_df = fetch_run(work, locations_df, batched_service, at(12, day=2))
        assert_same_rows(report_df.select("request_id"), zip([5, 6, 7, 8]))


def test_live_run_fetches_publishes_and_reports(spark, tmp_path, work):
    watermark = make_history_watermark(datetime.now() - timedelta(days=2))
    tables_dir = write_tables(
        tmp_path, tracked_locations=LOCATIONS, ingest_marks=watermark
    )
    board_df = weather_run_live(spark, tables_dir, make_fake_service(), work)
    assert_same_rows(
        board_df.select("location_name", "condition_text", "temp_c"),
        [("A", "Nada", 7.0)],
    )
    counts_df = spark.read.parquet(
        get_single_version_path(work, "reports/current_counts")
    )
    assert_same_rows(
        counts_df.filter("column_name = 'condition_text'").select(
            "stage", "n_rows", "n_missing"
        ),
        [("bronze", 1, 1), ("silver", 1, 0), ("warehouse", 1, 0)],
    )


def test_reports_run_on_live_run_output_tables(spark, work):
    watermark = make_history_watermark(datetime.now() - timedelta(days=2))
    for name, rows in {
        "tracked_locations": LOCATIONS,
        "ingest_marks": watermark,
    }.items():
        write_rows(
            Path(work.tables_dir, f"{name}.parquet", "first.parquet"), name, rows
        )
    weather_run_live(spark, work.tables_dir, make_fake_service(), work)

    hottest_df = hottest_locations_by_day(spark, work.tables_dir)
    assert_same_rows(hottest_df.select("location_name", "max_temp_c"), [("A", 7.0)])
    snapshots_df = clean_nulls_in_affected_runs(spark, work.tables_dir)
    assert_same_rows(snapshots_df.select("landing_id", "location_name"), [(1, "A")])
    (audit_row,) = audit_run_windows(spark, work.tables_dir).collect()
    assert audit_row.n_in_window == audit_row.n_window_hours
    board_df = latest_weather_board(spark, work.tables_dir, work)
    assert_same_rows(
        board_df.select("current_id", "history_id", "temp_c"), [(1, 1, 7.0)]
    )


def test_landed_requests_are_not_resent(spark, tmp_path, work):
    tables_dir = write_tables(tmp_path, tracked_locations=LOCATIONS)
    report_df = fetch_live_service(spark, tables_dir, make_fake_service(), work)
    assert_same_rows(
        report_df.select("q", "outcome").distinct(),
        [("A", "ok"), ("nowhere", "http_error")],
    )

    # Every request writes a row, whether it succeeds or fails.
    n_landed = report_df.count()
    sent_requests_df = read_landed(work).drop("http_status", "body", "error_text")
    fetch_and_land_responses(work, sent_requests_df, make_fake_service())
    assert read_landed(work).count() == n_landed
