"""Test physical plan properties that determine performance on large tables."""

import re

import pytest

from barolake.plans.bronze.upkeep import merge_versions, scan_bronze_time_range
from barolake.plans.corrections.holes import history_gaps
from barolake.plans.corrections.revisions import compare_endpoints
from barolake.plans.fetching.requests import plan_requests
from barolake.plans.reports.timelines import (
    rain_spells,
    compare_temperature_to_baseline,
)
from barolake.plans.warehouse.comparisons import reconcile_warehouse
from barolake.weather.documents import read_responses, snapshots, window_hours
from barolake.weather.layers import latest_clean
from barolake.weather.readings import read_readings
from barolake.weather.rules import HISTORY
from barolake.weather.tables import read_table
from tests.builders import at, write_tables
from tests.comparison import assert_same_rows


def final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


def test_silver_shuffles_once_after_partial_aggregation(spark, small_dir):
    plan = final_plan(
        latest_clean(read_table(spark, small_dir, "bronze_history"), HISTORY)
    )
    assert count_shuffles(plan) == 1
    assert "partial_max_by" in plan
    assert "PushedFilters: [IsNotNull(location_name)]" in plan


def test_numeric_readings_avoid_sort_and_prune_columns(spark, small_dir):
    plan = final_plan(read_readings(spark, small_dir, "temp_c"))
    assert "Sort" not in plan and "humidity" not in plan


@pytest.mark.parametrize(
    ("endpoint", "flatten"),
    [("current.json", snapshots), ("history.json", window_hours)],
)
def test_body_is_parsed_once_in_jvm_without_shuffle(
    spark, small_dir, endpoint, flatten
):
    responses_df = read_responses(spark, small_dir, endpoint)
    plan = final_plan(flatten(responses_df).filter("location_name > ''"))
    assert plan.count("parseJson") == 1
    assert count_shuffles(plan) == 0 and "Python" not in plan


def test_time_range_is_pushed_down_as_date_filter(spark, awkward_dir, work):
    plan = final_plan(scan_bronze_time_range(spark, awkward_dir, work))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(hour_time_date", plan)


@pytest.mark.parametrize("job", [history_gaps, rain_spells])
def test_two_level_time_series_jobs_scan_once(spark, small_dir, job):
    assert final_plan(job(spark, small_dir)).count("FileScan") == 1


@pytest.mark.parametrize("job", [plan_requests, reconcile_warehouse])
def test_plan_has_no_join(spark, small_dir, job):
    assert not re.search("Join|Cartesian", final_plan(job(spark, small_dir)))


def test_baseline_handles_skewed_location_without_window_function(
    spark, tmp_path, either_join
):
    readings = [
        ("busy", at(8 + second / 3600), float(second % 4)) for second in range(400)
    ]
    readings += [("busy", at(9), 7.0), ("quiet", at(8), 5.0)]
    bronze_rows = [
        {
            "landing_id": landing_id,
            "location_name": name,
            "hour_time": time,
            "temp_c": temp_c,
        }
        for landing_id, (name, time, temp_c) in enumerate(readings)
    ]
    result_df = compare_temperature_to_baseline(
        spark, write_tables(tmp_path, bronze_history=bronze_rows)
    )
    expected = [
        (name, time, temp, 400, 1.5, temp - 1.5) for name, time, temp in readings[:400]
    ]
    assert_same_rows(
        result_df, expected + [(*reading, 1, None, None) for reading in readings[400:]]
    )
    assert "Window" not in final_plan(result_df)


def test_endpoint_comparison_uses_sort_merge_join_without_broadcast(spark, awkward_dir):
    plan = final_plan(compare_endpoints(spark, awkward_dir))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def versions(spark, location_expr: str):
    return spark.range(0, 4000, 1, 4).selectExpr(
        "id AS landing_id",
        f"string({location_expr}) AS location_name",
        "timestamp_ntz'2025-03-09 08:00:00' AS hour_time",
        "bigint(NULL) AS n_merged",
    )


def test_merge_versions_shuffles_once_without_pre_shuffle_sort(spark):
    merged_df = merge_versions(versions(spark, "id % 2000"))
    assert_same_rows(merged_df, [(2000 + n, str(n), at(8), 2) for n in range(2000)])
    plan = final_plan(merged_df)
    assert count_shuffles(plan) == 1
    assert "Sort" not in plan.split("- Exchange ")[1]


def test_merge_versions_partially_aggregates_hot_key_before_shuffle(spark):
    merged_df = merge_versions(versions(spark, "least(id, 2000)"))
    single_version_rows = [(n, str(n), at(8), 1) for n in range(2000)]
    assert_same_rows(merged_df, [*single_version_rows, (3999, "2000", at(8), 2000)])
    assert re.search(r"- Exchange .*\n.*partial_max_by", final_plan(merged_df))
