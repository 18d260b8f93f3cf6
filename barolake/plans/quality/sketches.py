"""Approximate data profiles that shuffle fixed-size sketches instead of rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barolake.operators.cleaning import drop_null_keys
from barolake.operators.joins import union_by_name
from barolake.weather.tables import MEASURES, read_table

# 2^15 registers give a standard error of 0.6%.
_HLL_BITS = 15
# Limits the relative rank error of a quantile to 1/10,000.
_QUANTILE_ACCURACY = 10_000
# Count error is well under 0.25% of rows, so this includes all names at 1% and none at 0.5%.
_MIN_REPORTED_SHARE = 0.0075


def approx_location_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the number of distinct reporting locations per day and trailing seven days."""
    history_df = read_table(spark, tables_dir, "bronze_history")
    # Hash the names first because the HLL sketch ignores empty strings.
    name_sketch = F.hll_sketch_agg(F.xxhash64("location_name"), _HLL_BITS)
    daily_df = (
        drop_null_keys(history_df, ["location_name", "update_date"])
        .groupBy("update_date")
        .agg(F.count("*").alias("n_rows"), name_sketch.alias("names"))
    )
    is_same_day = F.col("age") == 0
    return (
        daily_df.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("update_date", "age").alias("update_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("n_rows"))).alias("n_rows"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("names"))).alias(
                "n_locations_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("names")).alias("n_locations_week"),
        )
        .filter(F.col("n_rows").isNotNull())
    )


def approx_measure_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the daily min, max and approximate percentiles of each measure's finite values."""
    value = F.col("value")
    quantiles = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    percentiles = F.percentile_approx(
        value, list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        drop_null_keys(read_table(spark, tables_dir, "bronze_history"), ["update_date"])
        .unpivot("update_date", list(MEASURES), "measure_name", "value")
        .filter(F.abs(value) < float("inf"))
        .groupBy("update_date", "measure_name")
        .agg(
            F.count("*").alias("n_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            *(percentiles[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def approx_frequent_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find names in about 1% or more of a table's rows, which would skew partitioning by name."""
    top_k = F.call_function(
        "approx_top_k", F.col("location_name"), F.lit(int(1 / _MIN_REPORTED_SHARE) + 1)
    )
    top_k_df = union_by_name(
        drop_null_keys(read_table(spark, tables_dir, table), ["location_name"]).agg(
            F.lit(table).alias("table_name"),
            F.count("*").alias("n_rows"),
            top_k.alias("top"),
        )
        for table in ("bronze_history", "bronze_current", "source_observations")
    )
    return (
        top_k_df.select("*", F.inline("top").alias("location_name", "est_rows"))
        .filter(F.col("est_rows") >= _MIN_REPORTED_SHARE * F.col("n_rows"))
        .select("table_name", "location_name", "n_rows", "est_rows")
    )
