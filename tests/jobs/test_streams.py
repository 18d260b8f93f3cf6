"""Test streaming jobs with late data, duplicates across batches and mid-batch failures."""

from pathlib import Path
from random import Random

import pytest

from barolake.plans.equivalents import load_equivalent_sql
from barolake.plans.replays import streams
from barolake.sources.lake import LakeTable
from barolake.streaming import landed, responses
from barolake.streaming.runner import stream_files
from barolake.weather.tables import SCHEMAS
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    at,
    current_response,
    history_response,
    make_response,
    write_rows,
)
from tests.comparison import assert_same_rows, assert_same_table, query_duckdb
from tests.stops import damaged, stopping_at


def deliver(work, run_stream, **tables):
    """Write one new file per table, run the stream from its checkpoint and read its output."""
    for name, rows in tables.items():
        source_dir = Path(work.path(name))
        write_rows(
            source_dir / f"{len(list(source_dir.glob('*')))}.parquet", name, rows
        )
    input_streams = [
        stream_files(work.spark, work.path(name), SCHEMAS[name]) for name in tables
    ]
    return run_stream(work, *input_streams).read()


@pytest.mark.parametrize(
    ("job", "maintain", "names"),
    [
        (
            streams.stream_history_to_bronze,
            responses.merge_hours_into_bronze,
            ["history_responses"],
        ),
        (streams.stream_region_windows, landed.keep_region_windows, ["bronze_history"]),
        (
            streams.stream_pair_endpoints,
            responses.pair_endpoints,
            ["current_responses", "history_responses"],
        ),
    ],
)
def test_result_is_unaffected_by_arrival_order_and_cross_batch_duplicates(
    work, awkward_dir, job, maintain, names
):
    tables = {name: generate_edge_case_tables(seed=1)[name] for name in names}
    for rows in tables.values():
        Random(2).shuffle(rows)
    deliver(
        work,
        maintain,
        **{name: rows[: len(rows) // 2] for name, rows in tables.items()},
    )
    overlapping_batch = {name: rows[len(rows) // 3 :] for name, rows in tables.items()}
    result_df = deliver(work, maintain, **overlapping_batch)
    assert_same_table(result_df, query_duckdb(awkward_dir, load_equivalent_sql(job)))


def test_restart_reads_only_new_files(work):
    run_stream = responses.merge_hours_into_bronze
    deliver(work, run_stream, history_responses=[history_response(1, "A", at(2), 1.0)])
    # Corrupt the processed file so that any attempt to reread it fails.
    Path(work.path("history_responses/0.parquet")).write_text("damaged")
    result_df = deliver(
        work, run_stream, history_responses=[history_response(2, "B", at(2), 2.0)]
    )
    assert_same_rows(
        result_df.select("location_name", "temp_c"), [("A", 1.0), ("B", 2.0)]
    )


def test_late_snapshot_does_not_overwrite_newer_snapshot(work):
    run_stream = responses.keep_latest_conditions
    first_batch = [
        current_response(1, "A", at(5), "new"),
        current_response(2, "B", at(1), "old"),
    ]
    late_batch = [
        current_response(3, "A", at(1), "old"),
        current_response(4, "B", at(1), "new"),
    ]
    deliver(work, run_stream, current_responses=first_batch)
    result_df = deliver(work, run_stream, current_responses=late_batch)
    assert_same_rows(
        result_df.select("location_name", "condition_text"),
        [("A", "new"), ("B", "new")],
    )


def test_late_failed_response_merges_two_outages_after_restart(work):
    def make_failed_response(request_id, hour):
        return make_response(request_id, at(hour), None, http_status=None)

    run_stream = responses.track_outages
    outages_df = deliver(
        work,
        run_stream,
        current_responses=[make_failed_response(1, 23), make_failed_response(3, 24.5)],
    )
    assert outages_df.count() == 2
    with stopping_at(LakeTable, "replace_partitions"):
        deliver(
            work,
            run_stream,
            current_responses=[
                make_failed_response(2, 24),
                make_failed_response(1, 23),
            ],
        )
    merged_df = deliver(work, run_stream, current_responses=[])
    assert_same_rows(merged_df, [(1, at(23), at(24.5), 3, 3)])


def test_late_row_updates_previous_day_windows(work):
    def make_reading(landing_id, time, temp_c):
        location = {"location_country": "X", "location_region": "R"}
        return {
            "landing_id": landing_id,
            "hour_time": time,
            "temp_c": temp_c,
            **location,
        }

    deliver(
        work, landed.keep_region_windows, bronze_history=[make_reading(1, at(-1), 2.0)]
    )
    with stopping_at(LakeTable, "replace_partitions"):
        deliver(
            work,
            landed.keep_region_windows,
            bronze_history=[make_reading(2, at(0.5), 4.0)],
        )
    result_df = deliver(work, landed.keep_region_windows, bronze_history=[])
    assert_same_rows(
        result_df.select("window_start", "n_rows", "mean_temp_c"),
        [(at(-3), 1, 2.0), (at(-2), 2, 3.0), (at(-1), 2, 3.0), (at(0), 1, 4.0)],
    )


def test_late_history_row_joins_current_conditions_once_after_restart(work):
    def process_responses(current, history):
        tables = {"current_responses": current, "history_responses": history}
        return deliver(work, responses.pair_endpoints, **tables)

    current_row = current_response(1, "A", at(5), "Mist")
    history_row = history_response(2, "A", at(5), 3.0)
    assert process_responses([current_row], []).isEmpty()
    # Fail after the history row is saved to state but before the joined row is written.
    with stopping_at(LakeTable, "append", call_no=2):
        process_responses([], [history_row])
    joined_df = process_responses([current_row], [])
    assert_same_rows(joined_df.select("condition_text", "hour_temp_c"), [("Mist", 3.0)])


def test_outage_batch_does_not_read_earlier_date_partitions(work):
    def process_failures(*hours):
        failures = [
            make_response(hour, at(hour), None, http_status=503) for hour in hours
        ]
        return deliver(work, responses.track_outages, current_responses=failures)

    process_failures(23, 24)
    with damaged(work.root, "2025-03-09"):
        process_failures(25)
    assert_same_rows(process_failures(), [(1, at(23), at(25), 3, 0)])


def test_region_window_batch_does_not_read_other_hour_partitions(work):
    def process_hour(n):
        row = {"landing_id": n, "hour_time": at(n), "temp_c": n}
        location = {"location_country": "X", "location_region": "R"}
        return deliver(
            work, landed.keep_region_windows, bronze_history=[row | location]
        )

    process_hour(10)
    with damaged(work.root, "_hour=10"):
        windows_df = process_hour(11).select("window_start", "mean_temp_c")
        assert_same_rows(
            windows_df, [(at(8), 10.0), (at(9), 10.5), (at(10), 10.5), (at(11), 11.0)]
        )


def test_endpoint_join_batch_does_not_read_other_hour_partitions(work):
    def process_runs(*hours):
        current = [current_response(n, "A", at(n), "Mist") for n in hours]
        history = [history_response(n, "A", at(n), n) for n in hours]
        tables = {"current_responses": current, "history_responses": history}
        return deliver(work, responses.pair_endpoints, **tables)

    process_runs(7)
    with damaged(work.root, "_hour=10"):
        process_runs(6, 8)
    assert_same_rows(process_runs().select("hour_temp_c"), zip([6.0, 7.0, 8.0]))


def test_deduplicates_repeatedly_polled_observations(work):
    def make_snapshot(landing_id, hour):
        return {
            "landing_id": landing_id,
            "location_name": "A",
            "current_last_updated": at(hour),
        }

    run_stream = landed.append_new_observations
    deliver(work, run_stream, bronze_current=[make_snapshot(5, 100)])
    result_df = deliver(
        work, run_stream, bronze_current=[make_snapshot(6, 100), make_snapshot(1, 2)]
    )
    assert_same_rows(
        result_df.select("current_last_updated", "landing_id"),
        [(at(100), 5), (at(2), 1)],
    )


def test_each_observation_is_appended_once_from_single_source_row(spark, awkward_dir):
    source_table = query_duckdb(
        awkward_dir,
        """SELECT DISTINCT location_name, current_last_updated, landing_id, current_temp_c,
                  current_condition_text
           FROM bronze_current WHERE location_name NOT NULL AND current_last_updated NOT NULL""",
    )
    source_by_id = {
        row["landing_id"]: tuple(row.values()) for row in source_table.to_pylist()
    }
    actual = streams.stream_new_observations(spark, awkward_dir).collect()
    assert_same_rows(actual, [source_by_id[row.landing_id] for row in actual])
    assert_same_rows(
        [row[:2] for row in actual], {row[:2] for row in source_by_id.values()}
    )
