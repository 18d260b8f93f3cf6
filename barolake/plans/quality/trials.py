"""Reproducible samples and corrupted copies of bronze for testing cleaning rules at full scale."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from barolake.operators.sampling import (
    mask_random_cells,
    sample_exact_fraction,
    with_copies,
)
from barolake.weather.readings import READING_KEY
from barolake.weather.rules import CURRENT, HISTORY
from barolake.weather.tables import MEASURES, read_table


def seeded_sample(
    spark: SparkSession,
    tables_dir: str,
    fraction: Fraction = Fraction(3, 10),
    seed: int = 1,
) -> DataFrame:
    """Draw an exact-size sample of bronze history without replacement."""
    history_df = read_table(spark, tables_dir, "bronze_history")
    readings_df = history_df.select("landing_id", *READING_KEY, *MEASURES)
    return sample_exact_fraction(readings_df, "landing_id", fraction, seed)


def mask_cells(
    spark: SparkSession, tables_dir: str, rate: float = 0.02, seed: int = 1
) -> DataFrame:
    """Return the bronze history columns used by silver, with a fraction of cells set to null."""
    columns = [field.source for field in HISTORY.fields]
    history_df = read_table(spark, tables_dir, "bronze_history").select(
        "landing_id", *columns
    )
    return mask_random_cells(history_df, "landing_id", columns, rate, seed)


def inject_duplicates(
    spark: SparkSession,
    tables_dir: str,
    fraction: Fraction = Fraction(1, 2),
    seed: int = 1,
) -> DataFrame:
    """Return the bronze snapshots plus exact duplicates of a sample of them."""
    columns = [field.source for field in CURRENT.fields]
    snapshots_df = read_table(spark, tables_dir, "bronze_current").select(
        "landing_id", *columns
    )
    return with_copies(snapshots_df, "landing_id", fraction, seed).select(
        "landing_id", "is_copy", *columns
    )
