"""Inspect all JSON fields in the service responses, including those not covered by a schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barolake.operators.json_walk import explode_leaf_values, explode_scalar_paths
from barolake.weather.documents import (
    has_success_status,
    read_all_responses,
    read_distinct_responses,
)


def flatten_all_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row per response and leaf field, with its JSON type and value."""
    responses_df = read_distinct_responses(spark, tables_dir).filter(
        has_success_status()
    )
    return explode_leaf_values(
        responses_df.select("endpoint", "request_id", "body"), "body"
    )


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the document count and first and last run per endpoint, field path and JSON type."""
    responses_df = read_all_responses(spark, tables_dir).filter(has_success_status())
    # Deduplicate with count_distinct after flattening to avoid shuffling response bodies.
    fields_df = explode_scalar_paths(
        responses_df.select("endpoint", "request_id", "run_utc", "body"), "body"
    )
    return fields_df.groupBy("endpoint", "field_path", "json_type").agg(
        F.count_distinct("request_id").alias("n_documents"),
        F.min("run_utc").alias("first_run_utc"),
        F.max("run_utc").alias("last_run_utc"),
    )
