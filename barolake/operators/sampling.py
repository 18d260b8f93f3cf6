"""Seeded sampling and fault injection that are deterministic across clusters."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barolake.functions.numbers import (
    HASH_RANGE,
    seeded_hash,
    is_in_hash_sample,
    floor_div,
)
from barolake.scratch import staged

_HISTOGRAM_BINS = 1024
_MAX_ROWS_TO_SORT = 100_000


def sample_exact_fraction(
    df: DataFrame, id_column: str, fraction: Fraction, seed: int
) -> DataFrame:
    """Sample exactly ``fraction`` of the distinct ids (rounded half to even), one row per id.

    The ids with the smallest seeded hashes are selected, so a smaller fraction yields a subset.
    """
    return df.filter(_is_sampled(df, id_column, fraction, seed)).dropDuplicates(
        [id_column]
    )


def with_copies(
    df: DataFrame, id_column: str, fraction: Fraction, seed: int
) -> DataFrame:
    """Append one duplicate of each row in an exact sample, flagged by ``is_copy``."""
    duplicates_df = sample_exact_fraction(df, id_column, fraction, seed).withColumn(
        "is_copy", F.lit(True)
    )
    return df.withColumn("is_copy", F.lit(False)).unionByName(duplicates_df)


def mask_random_cells(
    df: DataFrame, id_column: str, columns: Sequence[str], rate: float, seed: int
) -> DataFrame:
    """Null out cells in ``columns`` with probability ``rate``; ``n_masked`` counts them per row."""
    _validate_fraction(rate)
    mask_flags = {name: f"_hit_{name}" for name in columns}
    flagged_df = df.withColumns(
        {
            mask_flags[name]: is_in_hash_sample(
                rate, seed, F.col(id_column), F.lit(name)
            )
            for name in mask_flags
        }
    )
    return (
        flagged_df.withColumns(
            {name: F.when(~F.col(mask_flags[name]), F.col(name)) for name in mask_flags}
        )
        .withColumn(
            "n_masked", sum(F.col(flag).cast("int") for flag in mask_flags.values())
        )
        .drop(*mask_flags.values())
    )


def _validate_fraction(fraction: float | Fraction) -> None:
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share must be from 0 to 1, not {fraction}")


def _is_sampled(df: DataFrame, id_column: str, fraction: Fraction, seed: int) -> Column:
    """Return a predicate that selects the sampled ids. Computing it shuffles only the ids."""
    _validate_fraction(fraction)
    row_id = F.col(id_column)
    id_hash = seeded_hash(seed, row_id)
    population_df = (
        df.select(id_column).distinct().select(id_hash.alias("lot"), row_id.alias("id"))
    )
    with staged(population_df) as hashes_df:
        n_ids = hashes_df.count()
        sample_size = round(n_ids * fraction)
        if sample_size == 0:
            return F.lit(False)
        cutoff_hash, cutoff_id = _find_nth_smallest(hashes_df, n_ids, sample_size)
    return F.struct(id_hash.alias("lot"), row_id.alias("id")) <= F.struct(
        F.lit(cutoff_hash).alias("lot"), F.lit(cutoff_id).alias("id")
    )


def _find_nth_smallest(hashes_df: DataFrame, n_rows: int, rank: int) -> tuple[int, int]:
    """Return the (hash, id) at a 1-based rank, narrowing by histogram to avoid a global sort."""
    bin_width = HASH_RANGE
    while n_rows > _MAX_ROWS_TO_SORT and bin_width > 1:
        bin_width = max(1, bin_width // _HISTOGRAM_BINS)
        hash_bin = floor_div(F.col("lot"), bin_width)
        for bin_index, n_rows in sorted(hashes_df.groupBy(hash_bin).count().collect()):
            if rank <= n_rows:
                hashes_df = hashes_df.filter(hash_bin == bin_index)
                break
            rank -= n_rows
    return (
        hashes_df.orderBy("lot", "id")
        .limit(rank)
        .agg(F.max(F.struct("lot", "id")))
        .first()[0]
    )
