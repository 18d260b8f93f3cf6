"""Test edge cases and shuffle volume of the neighbour temperature check."""

import math
from random import Random

from barolake.plans.reports.neighbours import neighbour_temperature_check
from tests.builders import at, write_tables
from tests.comparison import assert_same_rows
from tests.counters import counting_rows

COLUMNS = (
    "landing_id",
    "location_name",
    "hour_time",
    "location_lat",
    "location_lon",
    "temp_c",
)


def history(tables_dir, rows) -> str:
    return write_tables(
        tables_dir, bronze_history=[dict(zip(COLUMNS, row)) for row in rows]
    )


def test_readings_are_not_shuffled_once_per_adjacent_cell(spark, tmp_path, either_join):
    rng = Random(3)
    rows = [
        (n, str(n), at(8), n / 10 - 50, rng.uniform(-180, 180), 5.0)
        for n in range(1000)
    ]
    with counting_rows(spark) as counts:
        actual = neighbour_temperature_check(spark, history(tmp_path, rows)).collect()
    assert_same_rows(actual, [(str(n), at(8), 5.0, 0, None, None) for n in range(1000)])
    # One shuffle each for readings, sites, cell sizes, the two join sides and the totals.
    assert len(rows) <= counts.shuffled < 6.5 * len(rows)


def test_only_valid_readings_count_as_neighbours(spark, tmp_path, either_join):
    rows = [
        (1, "west", at(8), 0.0, 179.99, 50.0),
        *[(2, "west", at(8), 0.0, 179.99, 10.0)] * 2,
        (3, "east", at(8), 0.0, -179.99, 20.0),
        (4, "", at(8), 0.0, -179.99, 30.0),
        (5, "east", at(9), 0.0, -179.99, 5.0),
        (6, None, at(8), 0.0, 180.0, 5.0),
        (7, "no time", None, 0.0, 180.0, 5.0),
        (8, "no place", at(8), None, 180.0, 5.0),
        (9, "no number", at(8), 0.0, 180.0, math.nan),
    ]
    assert_same_rows(
        neighbour_temperature_check(spark, history(tmp_path, rows)),
        [
            ("west", at(8), 10.0, 2, 25.0, -15.0),
            ("east", at(8), 20.0, 2, 20.0, 0.0),
            ("", at(8), 30.0, 2, 15.0, 15.0),
            ("east", at(9), 5.0, 0, None, None),
        ],
    )


def test_empty_history_returns_no_rows(spark, empty_dir, either_join):
    assert neighbour_temperature_check(spark, empty_dir).isEmpty()
