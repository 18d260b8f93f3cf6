"""Time series operators, with one series per key.

Partitioning a window by key alone would send a hot key to a single task, so these windows are
partitioned by key and a time bucket of up to a few days. Bucket boundaries are handled by
overlapping the buckets, or by a second window over one row per day.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barolake.functions.clock import (
    DAY,
    HOUR,
    to_date,
    duration_to_micros,
    add_hours,
    to_epoch_micros,
)
from barolake.functions.numbers import floor_div
from barolake.operators.cleaning import drop_null_keys
from barolake.operators.joins import lookup_join, union_by_name
from barolake.scratch import store


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    *,
    back: timedelta = timedelta(0),
    ahead: timedelta = timedelta(0),
) -> DataFrame:
    """Add window columns with a maximum lookback of ``back`` and lookahead of ``ahead``.

    ``build_columns`` receives a window ordered by epoch microseconds. The series is split into time
    buckets, and rows near a boundary are replicated to the adjacent bucket, which increases the
    shuffle size by at most 25%.
    """
    bucket_micros = duration_to_micros(max(DAY, 4 * (back + ahead)))
    micros = F.col("_tick")
    bucket_ids = F.sequence(
        floor_div(micros - duration_to_micros(ahead), bucket_micros),
        floor_div(micros + duration_to_micros(back), bucket_micros),
    )
    return (
        df.withColumn("_tick", to_epoch_micros(F.col(time_col)))
        .withColumn("_block", F.explode(bucket_ids))
        .withColumns(
            dict(build_columns(Window.partitionBy(*keys, "_block").orderBy(micros)))
        )
        .filter(F.col("_block") == floor_div(micros, bucket_micros))
        .drop("_tick", "_block")
    )


def value_at_offset(value: Column, window: WindowSpec, offset: timedelta) -> Column:
    """Return the value exactly ``offset`` away, or null. Use within :func:`with_window_columns`."""
    return F.max(value).over(
        window.rangeBetween(duration_to_micros(offset), duration_to_micros(offset))
    )


class TrailingWindow:
    """Rolling aggregates over the interval ``(t - width, t]`` for a row at time ``t``.

    Spark recomputes a sliding frame for every row, which is quadratic for a dense series. With time
    split into periods of length ``width``, each frame is a prefix of the current period plus a
    suffix of the previous one. Both are running aggregates, which take constant time per row.
    """

    def __init__(self, keys: Sequence[str], width: timedelta) -> None:
        period_window = Window.partitionBy(*keys, "_period")
        self._width = width
        self._forward = period_window.orderBy("_offset")
        descending_window = period_window.orderBy(F.desc("_offset"))
        self._backward = descending_window.rangeBetween(Window.unboundedPreceding, -1)

    def sum(self, value: Column) -> Column:
        """Return the sum of the non-null values in the window, or null if there are none."""
        current_sum, previous_sum = self._parts(F.sum, value)
        return F.coalesce(current_sum + previous_sum, current_sum, previous_sum)

    def min(self, value: Column) -> Column:
        """Return the minimum value in the window."""
        return F.least(*self._parts(F.min, value))

    def max(self, value: Column) -> Column:
        """Return the maximum value in the window."""
        return F.greatest(*self._parts(F.max, value))

    def value_before(self, value: Column, lag: timedelta) -> Column:
        """Return the value exactly ``lag`` earlier. ``lag`` must be within the window width."""
        return F.coalesce(
            value_at_offset(F.when(~F.col("_lent"), value), self._forward, -lag),
            value_at_offset(
                F.when(F.col("_lent"), value), self._forward, self._width - lag
            ),
        )

    def _parts(
        self, aggregate: Callable[[Column], Column], value: Column
    ) -> tuple[Column, Column]:
        return (
            aggregate(F.when(~F.col("_lent"), value)).over(self._forward),
            aggregate(F.when(F.col("_lent"), value)).over(self._backward),
        )


def with_trailing_columns(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    build_columns: Callable[[TrailingWindow], Mapping[str, Column]],
    width: timedelta,
) -> DataFrame:
    """Add columns that aggregate over the :class:`TrailingWindow` of each row."""
    micros = F.col("_tick")
    period_micros = duration_to_micros(width)
    return (
        df.withColumn("_tick", to_epoch_micros(F.col(time_col)))
        .withColumn("_lent", F.explode(F.lit([False, True])))
        .withColumn(
            "_period", floor_div(micros, period_micros) + F.col("_lent").cast("int")
        )
        .withColumn("_offset", F.pmod(micros, F.lit(period_micros)))
        .withColumns(dict(build_columns(TrailingWindow(keys, width))))
        .filter(~F.col("_lent"))
        .drop("_tick", "_lent", "_period", "_offset")
    )


def find_hourly_gaps(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Find the ranges of missing clock hours between each key's first and last rows.

    Returns the first and last missing hour of each gap as ``gap_start`` and ``gap_end``. Rows are
    pre-aggregated into an hourly bitmask per key and day before the shuffle.
    """
    daily_masks = df.groupBy(*keys, to_date(F.col(time_col)).alias("_day")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1), F.hour(time_col))).alias(
            "_bits"
        )
    )
    observed_hours = F.transform(
        F.filter(
            F.sequence(F.lit(0), F.lit(23)), lambda hour: F.bit_get("_bits", hour) == 1
        ),
        lambda hour: add_hours(F.col("_day").cast("timestamp_ntz"), hour),
    )
    previous_last_hour = F.lag(F.array_max("_hour")).over(_window_ordered_by_day(keys))
    hour_pairs = (
        daily_masks.withColumn("_hour", observed_hours)
        .withColumn("_before", F.array_prepend("_hour", previous_last_hour))
        .select(*keys, F.inline(F.arrays_zip("_before", "_hour")))
    )
    start = F.col("_before") + HOUR
    end = F.col("_hour") - HOUR
    return hour_pairs.filter(start <= end).select(
        *keys, start.alias("gap_start"), end.alias("gap_end")
    )


def number_streaks(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    continues: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add ``streak_no``, which numbers each key's streaks in time order, starting at 1.

    A row belongs to the previous row's streak if ``continues(previous, current)`` is true. Both
    arguments are structs of the non-key columns. Timestamps must be unique within a key.
    """

    def streak_start_flag(previous: Column, current: Column) -> Column:
        return F.when(previous.isNotNull() & continues(previous, current), 0).otherwise(
            1
        )

    day_window = Window.partitionBy(*keys, "_day").orderBy(time_col)
    row_struct = F.struct(*(name for name in df.columns if name not in keys))
    daily_streaks = (
        df.withColumns({"_day": to_date(F.col(time_col)), "_point": row_struct})
        .withColumn(
            "_starts",
            streak_start_flag(F.lag("_point").over(day_window), F.col("_point")),
        )
        .withColumn("_no", F.sum("_starts").over(day_window))
    )
    # Avoid double-counting a streak that continues from the previous day.
    carryover = 1 - streak_start_flag(
        F.lag("_last").over(_window_ordered_by_day(keys)), F.col("_first")
    )
    daily_offsets = (
        daily_streaks.groupBy(*keys, "_day")
        .agg(
            F.min_by("_point", time_col).alias("_first"),
            F.max_by("_point", time_col).alias("_last"),
            F.max("_no").alias("_n"),
        )
        .withColumn("_n_new", F.col("_n") - carryover)
        .select(
            *keys,
            "_day",
            (F.sum("_n_new").over(_window_ordered_by_day(keys)) - F.col("_n")).alias(
                "_shift"
            ),
        )
    )
    # Every day has an offset, but an inner join would add filters that prevent shuffle reuse.
    numbered = daily_streaks.join(daily_offsets, [*keys, "_day"], "left")
    return numbered.select(
        *df.columns, (F.col("_no") + F.col("_shift")).alias("streak_no")
    )


def as_of_join(
    events: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    event_time_col: str,
    series_time_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Join each event by key to the latest series row at or before it, within ``tolerance``.

    Unmatched events get nulls. Each distinct key and timestamp is looked up once, regardless of how
    many events share it. Timestamps in ``series`` must be unique within a key.
    """
    value_cols = [
        series_time_col,
        *(c for c in series.columns if c not in [*keys, series_time_col]),
    ]
    lookup_keys = (
        drop_null_keys(events, [*keys, event_time_col])
        .select(*keys, event_time_col)
        .distinct()
    )
    candidates = series.select(
        *keys,
        F.col(series_time_col).alias(event_time_col),
        F.struct(*value_cols).alias("_row"),
    )
    timeline = with_window_columns(
        union_by_name([lookup_keys, candidates]),
        keys,
        event_time_col,
        lambda window: {"_match": F.last("_row", ignorenulls=True).over(window)},
        back=tolerance,
    )
    within_tolerance = (
        F.col("_match")[series_time_col] >= F.col(event_time_col) - tolerance
    )
    matches = timeline.filter(F.col("_row").isNull() & within_tolerance).select(
        *keys, event_time_col, "_match.*"
    )
    return lookup_join(events, store(matches), [*keys, event_time_col])


def _window_ordered_by_day(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("_day")
