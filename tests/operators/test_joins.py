import math

import pytest
from pyspark.sql import functions as F

from barolake.operators.joins import (
    lookup_join,
    join_parents_to_children,
    union_with_source,
)
from barolake.operators.merging import (
    latest_batch_per_key,
    replace_groups,
    update_cells,
    upsert_cells,
    upsert_rows,
)
from barolake.scratch import store
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, either_join, how):
    df = spark.range(300).selectExpr(
        "if(id < 200, 1, nullif(id % 9, 8)) AS key", "id % 5 AS v"
    )
    lookup_df = spark.range(12).selectExpr("nullif(id % 6, 5) AS key", "id AS entry")
    expected = df.join(lookup_df, "key", how).collect()
    assert_same_rows(lookup_join(df, store(lookup_df), ["key"], how), expected)


@pytest.mark.parametrize(
    ("how", "n_rows"),
    [("left", 1200), ("inner", 1000), ("left_semi", 1000), ("left_anti", 200)],
)
def test_lookup_join_matches_hot_key_of_narrower_type(spark, either_join, how, n_rows):
    df = spark.range(1200).selectExpr("int(if(id < 1000, 7, id)) AS key", "id AS v")
    lookup_df = spark.range(10).selectExpr("id AS key", "id AS entry")
    joined_rows = lookup_join(df, store(lookup_df), ["key"], how).collect()
    assert len(joined_rows) == n_rows
    assert_same_rows(joined_rows, df.join(lookup_df, "key", how).collect())


def test_lookup_join_distributes_skewed_duplicates_across_tasks(spark, either_join):
    skewed_df = spark.range(0, 64_000, numPartitions=64).selectExpr(
        "if(id % 4 = 0, id, 7) AS key"
    )
    joined_df = lookup_join(skewed_df, store(spark.range(64_000).toDF("key")), ["key"])
    task_sizes = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(size for _, size in task_sizes) < 64_000 / 3


def test_parent_child_join_keeps_unmatched_rows_from_both_sides(spark, either_join):
    parents_df = spark.createDataFrame([(1, "a"), (2, "b")], ["key", "parent"])
    children_df = spark.createDataFrame(
        [(1, "x"), (1, "y"), (3, "z")], ["key", "child"]
    )
    joined_df = join_parents_to_children(parents_df, children_df, ["key"])
    assert_same_rows(
        joined_df.select("key", "parent", "child", "has_parent", "has_child"),
        [
            (1, "a", "x", True, True),
            (1, "a", "y", True, True),
            (2, "b", None, True, False),
            (3, None, "z", False, True),
        ],
    )


def test_union_with_source_aligns_columns_by_name(spark):
    tables = {"one": spark.sql("SELECT 1 a, 2 b"), "two": spark.sql("SELECT 3 c, 4 a")}
    assert_same_rows(
        union_with_source(tables, "origin"), [("one", 1, 2, None), ("two", 4, None, 3)]
    )


def test_update_cells_updates_matched_rows_without_inserting(spark, either_join):
    target_df = spark.createDataFrame(
        [
            ("A", 10.0, 50.0),
            ("A", 10.0, 50.0),
            ("B", 20.0, math.nan),
            (None, None, 70.0),
        ],
        "key string, a double, b double",
    )
    updates_df = spark.createDataFrame(
        [
            (1, "A", 11.0, math.nan, 0.0),
            (1, "A", 11.0, math.nan, 0.0),
            (2, "B", 1.0, 1.0, 0.0),
            (3, "B", 2.0, 2.0, 0.0),
            (4, None, 30.0, 71.0, 0.0),
            (5, "Z", 99.0, 99.0, 0.0),
        ],
        "id int, key string, a double, b double, extra double",
    )
    updated_df, rejected_df = update_cells(target_df, updates_df, ["key"], "id")
    assert_same_rows(
        updated_df,
        [("A", 11.0, 50.0, 1)] * 2 + [("B", 20.0, math.nan, 0), (None, 30.0, 71.0, 2)],
    )
    assert_same_rows(rejected_df.select("id"), [(2,), (3,)])


def test_upsert_cells_applies_updates_in_id_order(spark):
    target_df = spark.createDataFrame(
        [("A", 1.0, 1.0), ("B", 2.0, None)], ["key", "a", "b"]
    )
    updates_df = spark.createDataFrame(
        [
            (3, "A", math.nan, None),
            (2, "A", 7.0, None),
            (1, "A", 5.0, None),
            (4, "C", None, 9.0),
        ],
        ["id", "key", "a", "b"],
    )
    assert_same_rows(
        upsert_cells(target_df, updates_df, ["key"], ["a", "b"], "id"),
        [
            ("A", 7.0, 1.0, 3, "updated"),
            ("B", 2.0, None, 0, "kept"),
            ("C", None, 9.0, 1, "inserted"),
        ],
    )


def test_upsert_rows_overwrites_values_even_with_null(spark):
    target_df = spark.createDataFrame([("A", 1.0), ("B", 2.0)], ["key", "a"])
    updates_df = spark.createDataFrame([("A", None), ("C", 3.0)], ["key", "a"])
    assert_same_rows(
        upsert_rows(target_df, updates_df, ["key"]),
        [("A", None, "replaced"), ("B", 2.0, "kept"), ("C", 3.0, "inserted")],
    )


def test_latest_batch_replaces_all_rows_for_key(spark, either_join):
    target_df = spark.createDataFrame(
        [("A", 0), ("A", 0), ("B", 0), (None, 0)], ["key", "batch"]
    )
    updates_df = spark.createDataFrame(
        [("A", 1), ("A", 2), ("A", 2), ("C", 1)], ["key", "batch"]
    )
    assert_same_rows(
        replace_groups(
            target_df, latest_batch_per_key(updates_df, ["key"], "batch"), ["key"]
        ),
        [("A", 2), ("A", 2), ("B", 0), ("C", 1), (None, 0)],
    )
