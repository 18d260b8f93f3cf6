"""Test the block-partitioned time series operators against Python loops over the full series."""

from datetime import datetime, timedelta
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from barolake.functions.clock import DAY, HOUR, duration_to_micros
from barolake.operators.series import (
    as_of_join,
    find_hourly_gaps,
    number_streaks,
    with_trailing_columns,
    with_window_columns,
)
from tests.comparison import assert_same_rows

# Start just before the Unix epoch to cover both negative and positive timestamps.
START = datetime(1969, 12, 27)


def random_series(seed: int, n_points: int) -> list[tuple[datetime, int]]:
    rng = Random(seed)
    half_hours = sorted(rng.sample(range(480), n_points))
    return [
        (START + timedelta(minutes=30 * n), int(rng.random() < 0.1)) for n in half_hours
    ]


SERIES = {
    "dense": random_series(1, 400),
    "sparse": random_series(2, 6),
    "lone": random_series(3, 1),
}


@pytest.fixture
def points(spark):
    rows = [(key, *point) for key, series in SERIES.items() for point in series]
    return spark.createDataFrame(rows, "key string, time timestamp_ntz, value int")


def test_windows_span_block_boundaries(points):
    lookback, lookahead = 5 * HOUR, HOUR
    counts_df = with_window_columns(
        points,
        ["key"],
        "time",
        lambda window: {
            "n": F.count("*").over(
                window.rangeBetween(
                    -duration_to_micros(lookback), duration_to_micros(lookahead)
                )
            )
        },
        back=lookback,
        ahead=lookahead,
    )
    assert_same_rows(
        counts_df,
        [
            (
                key,
                time,
                value,
                sum(
                    time - lookback <= other_time <= time + lookahead
                    for other_time, _ in series
                ),
            )
            for key, series in SERIES.items()
            for time, value in series
        ],
    )


def test_trailing_windows_exclude_start_and_include_end(points):
    value, width = F.col("value"), 5 * HOUR
    expected = []
    for key, series in SERIES.items():
        for time, current_value in series:
            window_values = [
                other_value
                for other_time, other_value in series
                if time - width < other_time <= time
            ]
            lagged = dict(series).get(time - 2 * HOUR)
            expected.append(
                (
                    key,
                    time,
                    current_value,
                    sum(window_values),
                    min(window_values),
                    max(window_values),
                    lagged,
                )
            )

    def build_metrics(window):
        lagged = window.value_before(value, 2 * HOUR)
        return {
            "a": window.sum(value),
            "b": window.min(value),
            "c": window.max(value),
            "d": lagged,
        }

    assert_same_rows(
        with_trailing_columns(points, ["key"], "time", build_metrics, width), expected
    )


def test_trailing_windows_scale_to_per_second_readings(spark):
    readings_df = spark.range(200_000).selectExpr(
        "1 AS key", "TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(0, 0, 0, id) AS time"
    )
    counts_df = with_trailing_columns(
        readings_df, ["key"], "time", lambda window: {"n": window.sum(F.lit(1))}, DAY
    )
    assert counts_df.agg(F.max("n")).first()[0] == DAY.total_seconds()


def test_hourly_gaps_span_days_without_data(points):
    expected = [
        (key, prev_hour + HOUR, next_hour - HOUR)
        for key, series in SERIES.items()
        for prev_hour, next_hour in pairwise(
            time.replace(minute=0) for time, _ in series
        )
        if next_hour - prev_hour > HOUR
    ]
    assert_same_rows(find_hourly_gaps(points.union(points), ["key"], "time"), expected)


@pytest.mark.parametrize("max_pause", [HOUR, 1000 * HOUR])
def test_streaks_continue_across_day_boundaries(points, max_pause):
    expected = []
    for key, series in SERIES.items():
        streak_no = 1
        expected.append((key, *series[0], streak_no))
        for prev_point, point in pairwise(series):
            streak_no += (
                point[1] != prev_point[1] or point[0] - prev_point[0] > max_pause
            )
            expected.append((key, *point, streak_no))

    def continues_streak(prev_row, row):
        return (row.value == prev_row.value) & (row.time <= prev_row.time + max_pause)

    assert_same_rows(
        number_streaks(points, ["key"], "time", continues_streak), expected
    )


def test_as_of_join_matches_latest_row_within_tolerance(spark, points, either_join):
    event_times = [START + timedelta(minutes=45 * n) for n in range(-2, 330)] + [
        START,
        None,
    ]
    events = [
        (key, event_time)
        for key in [*SERIES, "unknown", None]
        for event_time in event_times
    ]

    def find_match(key, event_time):
        candidates = [
            p
            for p in SERIES.get(key, [])
            if event_time and event_time - 3 * HOUR <= p[0] <= event_time
        ]
        return max(candidates, default=(None, None))

    events_df = spark.createDataFrame(events, "key string, moment timestamp_ntz")
    joined_df = as_of_join(events_df, points, ["key"], "moment", "time", 3 * HOUR)
    assert_same_rows(joined_df, [(*event, *find_match(*event)) for event in events])
