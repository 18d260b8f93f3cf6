"""Column profiling and cell-level data quality checks."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barolake.functions.numbers import nan_to_null
from barolake.operators.cleaning import DatasetSpec, any_null, conform, fill_defaults
from barolake.operators.latest import latest_per_key


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's position, type, and total, missing (null or NaN) and present counts."""
    entries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_pos"),
            F.lit(dtype).alias("data_type"),
            F.count(nan_to_null(F.col(name)) if dtype == "double" else name).alias(
                "n_present"
            ),
        )
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    stats_df = df.agg(F.count("*").alias("n_rows"), F.array(*entries).alias("entries"))
    return stats_df.select("n_rows", F.inline("entries")).select(
        "column_name",
        "column_pos",
        "data_type",
        "n_rows",
        (F.col("n_rows") - F.col("n_present")).alias("n_missing"),
        "n_present",
    )


def compute_cleaning_funnel(
    df: DataFrame, spec: DatasetSpec, tie_breaker: str
) -> DataFrame:
    """Return one row of counts for the cleaning steps in ``spec``, computed in a single pass.

    ``n_in`` equals ``n_dropped + n_superseded + n_out``. ``n_filled`` counts the rows that are not
    dropped and need a default, and ``n_out_filled`` counts those that also survive deduplication.
    """
    is_dropped = F.col("dropped")
    is_filled = F.col("filled")
    flagged_df = conform(df, spec, [tie_breaker]).withColumns(
        {"dropped": any_null(spec.required), "filled": any_null(list(spec.defaults))}
    )
    per_key_df = latest_per_key(
        fill_defaults(flagged_df, spec.defaults).select(
            *spec.identity, tie_breaker, is_dropped, is_filled
        ),
        [spec.key, "dropped"],
        [*spec.recency, tie_breaker],
        n_rows=F.count("*"),
        n_filled=F.count_if(is_filled),
    )

    def sum_if(value: Column, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))

    return per_key_df.agg(
        sum_if(F.col("n_rows"), F.lit(True)).alias("n_in"),
        sum_if(F.col("n_rows"), is_dropped).alias("n_dropped"),
        sum_if(F.col("n_filled"), ~is_dropped).alias("n_filled"),
        sum_if(F.col("n_rows") - 1, ~is_dropped).alias("n_superseded"),
        F.count_if(~is_dropped).alias("n_out"),
        F.count_if(~is_dropped & is_filled).alias("n_out_filled"),
    )


def findings(problems: Mapping[str, Column]) -> Column:
    """Return an array of ``(column_name, problem)`` structs for columns with a non-null problem."""
    entries = [
        F.when(
            problem.isNotNull(),
            F.struct(F.lit(name).alias("column_name"), problem.alias("problem")),
        )
        for name, problem in problems.items()
    ]
    return F.array_compact(F.array(*entries))
