from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from barolake.functions import clock
from barolake.weather.rules import HOURLY
from tests.builders import at


def evaluate(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


def test_parse_time_accepts_only_valid_timestamps_in_api_format(spark):
    cases = {
        "2025-03-09 2:30": at(2.5),
        "2025-03-09 02:30": at(2.5),
        "2024-02-29 23:59": datetime(2024, 2, 29, 23, 59),
        "2025-02-29 1:00": None,
        "2025-03-09 24:00": None,
        "2025-03-09 1:60": None,
        "2025-3-9 1:00": None,
        "2025-03-09 1:00:00": None,
        "2025-03-09T01:00": None,
        " 2025-03-09 1:00": None,
        "2025-03-09 1:00\n": None,
        "0000-01-01 1:00": None,
        "": None,
    }
    assert evaluate(spark, *(clock.parse_time(F.lit(text)) for text in cases)) == (
        *cases.values(),
    )


def test_timestamp_in_dst_gap_preserves_wall_clock_time(spark):
    timestamp = clock.time_literal(datetime(2025, 3, 9, 2, 30, 7, 500))
    columns = (
        clock.format_time(timestamp),
        clock.format_date(timestamp),
        clock.truncate_to_hour(timestamp),
    )
    assert evaluate(spark, *columns) == ("2025-03-09 02:30:07", "2025-03-09", at(2))


def test_epoch_micros_and_interval_division_round_toward_negative_infinity(spark):
    just_before_epoch = clock.time_literal(datetime(1970, 1, 1) - clock.MICROSECOND)
    quotients = [
        clock.floor_div_interval(F.lit(timedelta(minutes=n)), clock.HOUR)
        for n in (-61, -60, -1, 59)
    ]
    assert evaluate(spark, clock.to_epoch_micros(just_before_epoch), *quotients) == (
        -1,
        -2,
        -1,
        -1,
        0,
    )


def test_count_clock_hours_includes_both_bounds(spark):
    ranges = [
        (at(1), at(2)),
        (at(1.1), at(2.1)),
        (at(1.1), at(1.9)),
        (at(5), at(1)),
        (None, at(1)),
    ]
    counts = [
        clock.count_clock_hours(*map(clock.time_literal, bounds)) for bounds in ranges
    ]
    assert evaluate(spark, *counts) == (2, 1, 0, 0, 0)


def test_window_spanning_midnight_covers_two_dates(spark):
    run_utc = clock.time_literal(at(2.5))
    start, end, dates = evaluate(
        spark,
        HOURLY.window_start(run_utc),
        HOURLY.window_end(run_utc),
        HOURLY.dates(run_utc),
    )
    assert (start, end) == (datetime(2025, 3, 8, 23, 25), datetime(2025, 3, 9, 0, 25))
    assert dates == [date(2025, 3, 8), date(2025, 3, 9)]
    assert HOURLY.first_run_reaching(end) == at(2.5)
