"""Gapless, globally ordered row numbers without shuffling all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barolake.scratch import ensure_checkpoint_dir


def number_rows(
    df: DataFrame, order: Sequence[str], output_column: str, start: int = 1
) -> DataFrame:
    """Sort ascending with nulls last, and number the rows from ``start`` in a new first column.

    Each range partition is numbered independently, then offset by the row counts of the preceding
    partitions. Rows that tie on ``order`` should be exact duplicates, so that task retries are
    deterministic. The output partitions are in sort order, as are the files written from them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sorted_df = (
        # Use the source partition as the last sort key, so that many duplicates can span partitions.
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*(F.col(column).asc_nulls_last() for column in order), "_origin")
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
        # Every action resamples the range boundaries, so checkpoint to keep them fixed.
        .checkpoint()
    )
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )

    offsets, next_number = {}, start
    for partition_id, first_row_id, n_rows in sorted(partition_stats):
        offsets[partition_id] = next_number - first_row_id
        next_number += n_rows
    offsets_sql = ", ".join(
        f"{offsets.get(i, 0)}L" for i in range(max(offsets, default=0) + 1)
    )
    return sorted_df.select(
        F.expr(f"_serial + array({offsets_sql})[_range]").alias(output_column),
        *df.columns,
    )
