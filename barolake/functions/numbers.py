"""Numeric column expressions."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_RANGE = 2**32


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since both represent a missing value."""
    return F.nanvl(value, F.lit(None))


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def seeded_hash(seed: int, *cols: Column) -> Column:
    """Hash the seed and columns to a deterministic pseudo-random integer below ``HASH_RANGE``.

    Uses the first eight hex digits of the MD5 of ``seed|col|...``, so the result is stable across
    clusters, partitionings and task retries.
    """
    return F.conv(_seeded_hash_hex(seed, cols), 16, 10).cast("bigint")


def is_in_hash_sample(fraction: float, seed: int, *cols: Column) -> Column:
    """Return whether :func:`seeded_hash` falls in the lowest ``fraction`` of its range."""
    return _seeded_hash_hex(seed, cols) <= f"{math.ceil(fraction * HASH_RANGE) - 1:08x}"


def _seeded_hash_hex(seed: int, cols: Sequence[Column]) -> Column:
    hash_input = F.concat_ws(
        "|", F.lit(str(seed)), *(col.cast("string") for col in cols)
    )
    return F.substring(F.md5(hash_input), 1, 8)
