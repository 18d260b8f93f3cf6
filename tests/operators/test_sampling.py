import hashlib
from fractions import Fraction

import pytest

from barolake.operators import sampling
from barolake.operators.numbering import number_rows
from tests.comparison import assert_same_rows


def reference_hash(*parts) -> int:
    return int(hashlib.md5("|".join(map(str, parts)).encode()).hexdigest()[:8], 16)


@pytest.mark.parametrize(
    ("n_ids", "fraction", "size"),
    [(5, "1/2", 2), (7, "1/2", 4), (9, "0", 0), (9, "1", 9)],
)
def test_sample_size_is_exact_and_rounds_half_to_even(spark, n_ids, fraction, size):
    df = spark.range(n_ids).union(spark.range(n_ids))
    sample_df = sampling.sample_exact_fraction(df, "id", Fraction(fraction), seed=3)
    assert_same_rows(
        sample_df, zip(sorted(range(n_ids), key=lambda n: reference_hash(3, n))[:size])
    )


def test_large_histogram_based_sample_matches_sorted_reference(spark):
    n_ids = 240_000
    sample_df = sampling.sample_exact_fraction(
        spark.range(n_ids), "id", Fraction(1, 2), seed=1
    )
    expected = sorted(range(n_ids), key=lambda n: reference_hash(1, n))[: n_ids // 2]
    assert sorted(sample_df.toArrow()["id"].to_pylist()) == sorted(expected)


@pytest.mark.parametrize("rate", [0, 0.3, 1])
def test_mask_random_cells_uses_per_cell_hash(spark, rate):
    df = spark.range(50).selectExpr("id", "1 v")
    masked_df = sampling.mask_random_cells(df, "id", ["v"], rate, seed=2)
    mask = [reference_hash(2, n, "v") / 2**32 < rate for n in range(50)]
    assert_same_rows(
        masked_df,
        [
            (n, None if is_masked else 1, int(is_masked))
            for n, is_masked in enumerate(mask)
        ],
    )


def test_with_copies_rejects_fraction_above_one(spark):
    with pytest.raises(ValueError, match="from 0 to 1"):
        sampling.with_copies(spark.range(3), "id", Fraction(3, 2), seed=1)


def test_row_numbers_are_consecutive_in_sort_order(spark):
    df = spark.range(0, 9000, numPartitions=7).selectExpr(
        "nullif(if(id < 4000, 5, id), 8000) v"
    )
    values = sorted([5] * 4000 + [n for n in range(4000, 9000) if n != 8000]) + [None]
    numbered_df = number_rows(df, ["v"], "no", start=10)
    assert numbered_df.rdd.getNumPartitions() > 1
    assert [tuple(row) for row in numbered_df.collect()] == list(
        enumerate(values, start=10)
    )


def test_row_numbers_are_stable_after_executor_shuffle_output_is_lost(spark):
    df = spark.range(0, 9000, numPartitions=7).selectExpr("xxhash64(id) v")
    numbered_df = number_rows(df, ["v"], "no")
    expected = numbered_df.collect()
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert numbered_df.select("no", "v").collect() == expected
