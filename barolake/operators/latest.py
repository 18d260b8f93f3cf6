"""Deduplication and top-N per key. Groups are reduced before the shuffle, so hot keys are safe."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    **aggregates: Column,
) -> DataFrame:
    """Return the row with the greatest ``order`` value for each key.

    Nulls rank lowest. The last element of ``order`` is the tie-breaker and must not be null.
    ``aggregates`` are computed over all rows of the key; they add or replace columns.
    """
    value_columns = [
        name for name in rows.columns if name not in keys and name not in aggregates
    ]
    extra_aggs = [agg.alias(name) for name, agg in aggregates.items()]
    output_columns = list(dict.fromkeys([*rows.columns, *aggregates]))
    grouped = rows.groupBy(*keys)
    if len(order) == 1:
        # One aggregate per column lets Spark prune unused ones and skip the sort for numeric types.
        latest_values = [F.max_by(name, order[0]).alias(name) for name in value_columns]
        return grouped.agg(*latest_values, *extra_aggs).select(*output_columns)
    latest_row = F.max_by(F.struct(*value_columns), F.struct(*order)).alias("_winner")
    return (
        grouped.agg(latest_row, *extra_aggs)
        .select(*keys, "_winner.*", *aggregates)
        .select(*output_columns)
    )


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows for each key, numbered from 1 in ``rank_no``.

    Spark applies the limit on both sides of the shuffle, so each task sends at most ``limit`` rows
    per key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank_no", rank).filter(F.col("rank_no") <= limit)


def deduplicate_with_counts(rows: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate on all non-id columns, keeping the smallest id and the count in ``n_copies``."""
    value_columns = [name for name in rows.columns if name != id_column]
    # Grouping normalizes -0.0 to 0.0, so take doubles from the retained row, not the grouping key.
    double_columns = [name for name, dtype in rows.dtypes if dtype == "double"]
    keys = [
        F.col(name).alias(f"_{name}") if name in double_columns else name
        for name in value_columns
    ]
    deduplicated_df = rows.groupBy(*keys).agg(
        F.min(id_column).alias(id_column),
        *(F.min_by(name, id_column).alias(name) for name in double_columns),
        F.count("*").alias("n_copies"),
    )
    return deduplicated_df.select(*rows.columns, "n_copies")
