import math
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barolake.operators.cleaning import (
    cast_columns,
    clean_batches_with_null_keys,
    clean_and_deduplicate,
)
from barolake.operators.latest import (
    deduplicate_with_counts,
    top_n_per_key,
    latest_per_key,
)
from barolake.operators.profile import column_profile, compute_cleaning_funnel
from barolake.weather.rules import CURRENT
from tests.builders import at
from tests.comparison import assert_same_rows


@pytest.fixture
def snapshots(spark):
    return spark.createDataFrame(
        [
            (1, 1, "A", "R", "X", "2025-03-09 9:00", -34.65, -58.57, "Mist"),
            (2, 1, "A", "R", "X", "2025-03-09 10:00", -34.65, -58.57, None),
            (3, 1, "A", "R", "X", None, -34.65, -58.57, "Rain"),
            (4, 1, "B", None, "X", "2025-03-09 10:00", 1.9, 2.9, "Sunny"),
            (5, 2, "C", "R", "X", "soon", None, math.nan, "Sunny"),
            (6, 2, None, "R", "X", "2025-03-09 10:00", 0.0, 0.0, "Sunny"),
        ],
        ["id", "batch", *(field.source for field in CURRENT.fields)],
    )


def test_cleaning_fills_nulls_before_deduplicating(snapshots):
    assert_same_rows(
        clean_and_deduplicate(snapshots, CURRENT, ["id"]),
        [
            (2, "A", "R", "X", at(10), -34, -58, "Nada"),
            (5, "C", "R", "X", datetime(1900, 1, 1), -1, -1, "Sunny"),
        ],
    )


def test_only_batches_with_null_keys_are_cleaned(snapshots, either_join):
    result_df = clean_batches_with_null_keys(snapshots, CURRENT, "batch", keep=["id"])
    assert_same_rows(
        result_df.select(
            "id", "was_cleaned", "region_name", "latitude", "condition_text"
        ),
        [
            (1, False, "R", -34, "Mist"),
            (2, False, "R", -34, None),
            (3, False, "R", -34, "Rain"),
            (4, False, None, 1, "Sunny"),
            (5, True, "R", -1, "Sunny"),
        ],
    )


def test_cleaning_funnel_accounts_for_every_row(snapshots):
    assert compute_cleaning_funnel(snapshots, CURRENT, "id").first().asDict() == {
        "n_in": 6,
        "n_dropped": 2,
        "n_filled": 3,
        "n_superseded": 2,
        "n_out": 2,
        "n_out_filled": 2,
    }


def test_column_profile_counts_nan_as_missing(snapshots):
    assert_same_rows(
        column_profile(snapshots.select("location_localtime", "location_lon")),
        [
            ("location_localtime", 1, "string", 6, 1, 5),
            ("location_lon", 2, "double", 6, 1, 5),
        ],
    )


def test_narrowing_cast_truncates_toward_zero_and_never_raises(spark):
    values = [-0.9, 32767.9, -32768.9, 32768.0, math.inf, math.nan]
    cast_df = cast_columns(
        spark.createDataFrame([(v,) for v in values], ["v"]), {"v": "smallint"}
    )
    assert [row.v for row in cast_df.collect()] == [0, 32767, -32768, None, None, None]


def test_deduplication_keeps_first_row_unchanged(spark):
    rows = [
        (3, 0.0),
        (1, -0.0),
        (4, math.nan),
        (5, math.nan),
        (6, None),
        (7, None),
        (8, -1.0),
    ]
    deduplicated = sorted(
        deduplicate_with_counts(
            spark.createDataFrame(rows, ["id", "v"]), "id"
        ).collect()
    )
    assert_same_rows(
        deduplicated, [(1, 0.0, 2), (4, math.nan, 2), (6, None, 2), (8, -1.0, 1)]
    )
    assert math.copysign(1, deduplicated[0].v) == -1


_SMALL_NULLABLE_INTS = st.none() | st.integers(0, 2)


@settings(max_examples=8, deadline=None, database=None)
@given(
    rows=st.lists(
        st.tuples(_SMALL_NULLABLE_INTS, _SMALL_NULLABLE_INTS, _SMALL_NULLABLE_INTS)
    ),
    n_partitions=st.integers(1, 4),
)
def test_latest_per_key_is_unaffected_by_duplicates_and_partitioning(
    spark, rows, n_partitions
):
    numbered = [(*row, row_id) for row_id, row in enumerate(rows)]
    df = spark.createDataFrame(numbered * 2, "key int, time int, value int, id int")
    by_time = sorted(
        numbered, key=lambda row: (-1 if row[1] is None else row[1], row[3])
    )
    for order_by, sorted_rows in ((["time", "id"], by_time), (["id"], numbered)):
        latest_df = latest_per_key(df.repartition(n_partitions), ["key"], order_by)
        assert_same_rows(latest_df, {row[0]: row for row in sorted_rows}.values())


def test_top_n_per_key_applies_limit_before_shuffle(spark):
    top_df = top_n_per_key(
        spark.range(9).selectExpr("id % 2 AS key", "id"), ["key"], ["id"], 2
    )
    assert_same_rows(top_df, [(0, 0, 1), (0, 2, 2), (1, 1, 1), (1, 3, 2)])
    assert "2, Partial" in top_df._jdf.queryExecution().executedPlan().toString()
