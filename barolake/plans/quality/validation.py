"""Data quality checks for responses, rows and column values."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barolake.functions.clock import parse_time
from barolake.functions.numbers import nan_to_null
from barolake.operators.cleaning import FieldSpec, cast_or_null
from barolake.operators.nested import get_value_at_path, get_number_at_path
from barolake.operators.profile import findings
from barolake.weather.documents import (
    CURRENT_ENDPOINT,
    extract_hours,
    parse_responses,
    read_distinct_responses,
    succeeded,
)
from barolake.weather.readings import READING_KEY
from barolake.weather.rules import CURRENT, PLAUSIBLE_RANGES, WAREHOUSE_TEXT_LENGTH
from barolake.weather.tables import MEASURES, read_table
from barolake.weather.workspace import Workspace


def quarantine_responses(
    spark: SparkSession, tables_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Write responses as accepted or quarantined, and return the quarantined ones with reasons."""
    document = F.col("document")
    is_current = F.col("endpoint") == CURRENT_ENDPOINT
    current = get_value_at_path(document, ["current"])
    current_items = F.when(~F.to_json(current).isin("null", "[]"), F.array(current))
    reason = (
        F.when(~succeeded(), F.col("outcome"))
        .when(
            get_value_at_path(document, ["location", "name"], "string").isNull(),
            "no_name",
        )
        .when(is_current, _item_validation_error("last_updated"))
        .otherwise(_item_validation_error("time"))
    )
    validated_df = (
        parse_responses(read_distinct_responses(spark, tables_dir))
        .withColumn(
            "items",
            F.when(is_current, current_items).otherwise(extract_hours(document)),
        )
        .withColumn("reason", reason)
        .drop("document", "outcome", "items")
    )
    output_dir = (work or Workspace.fresh(spark)).new_edition("checked/responses")
    quarantined_df = _write_by_verdict(
        validated_df, F.col("reason").isNotNull(), output_dir
    )
    return quarantined_df.select(
        "endpoint", "request_id", "run_utc", "location_id", "reason"
    )


def validate_reading_ranges(
    spark: SparkSession, tables_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Quarantine bronze readings with out-of-range measures and return one row per violation."""
    range_checks = {
        name: F.when(F.col(name) < low, "low").when(
            nan_to_null(F.col(name)) > high, "high"
        )
        for name, (low, high) in PLAUSIBLE_RANGES.items()
    }
    bronze_df = read_table(spark, tables_dir, "bronze_history")
    output_dir = (work or Workspace.fresh(spark)).new_edition("checked/readings")
    quarantined_df = _write_by_verdict(
        bronze_df, F.coalesce(*range_checks.values()).isNotNull(), output_dir
    )
    value = F.coalesce(
        *(F.when(F.col("column_name") == name, F.col(name)) for name in MEASURES)
    )
    violations_df = quarantined_df.dropDuplicates(["landing_id"]).select(
        "*", F.inline(findings(range_checks))
    )
    return violations_df.select(
        "landing_id",
        F.col("column_name").alias("measure_name"),
        value.alias("measure_value"),
        F.col("problem").alias("side"),
        *READING_KEY,
    )


def validate_warehouse_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each snapshot value that does not fit its declared silver or warehouse type."""
    snapshots_df = read_table(spark, tables_dir, "bronze_current")
    source_types = dict(snapshots_df.dtypes)
    type_checks = {
        field.source: _cell_validation_error(field, source_types[field.source])
        for field in CURRENT.fields
    }
    return snapshots_df.select(
        "landing_id", F.inline(findings(type_checks)), "location_name"
    ).distinct()


def _item_validation_error(time_field: str) -> Column:
    """Return the error code for the ``items`` column, or null if it is valid.

    ``items`` holds the objects in a document that contain a timestamp and the measures.
    """

    def has_invalid_time(item: Column) -> Column:
        return parse_time(get_value_at_path(item, [time_field], "string")).isNull()

    def has_invalid_measure(item: Column) -> Column:
        is_present = {
            name: get_value_at_path(item, [name], "string").isNotNull()
            for name in MEASURES
        }
        return reduce(
            or_,
            (
                get_number_at_path(item, [name]).isNull() & is_present[name]
                for name in MEASURES
            ),
        )

    return (
        F.when(F.coalesce(F.array_size("items"), F.lit(0)) == 0, "no_data")
        .when(F.exists("items", has_invalid_time), "bad_time")
        .when(F.exists("items", has_invalid_measure), "bad_measure")
    )


def _cell_validation_error(field: FieldSpec, source_type: str) -> Column:
    value = F.col(field.source)
    normalized_value = nan_to_null(value) if source_type == "double" else value
    null_check = F.when(
        normalized_value.isNull(), "required" if field.default is None else None
    )
    if field.data_type == "string":
        return null_check.when(F.length(value) > WAREHOUSE_TEXT_LENGTH, "too_long")
    cast_error = "not_a_time" if field.data_type == "timestamp_ntz" else "overflow"
    return null_check.when(
        cast_or_null(value, source_type, field.data_type).isNull(), cast_error
    )


def _write_by_verdict(df: DataFrame, is_invalid: Column, output_dir: str) -> DataFrame:
    """Write ``df`` partitioned by ``verdict`` in one pass and read back the quarantined rows."""
    labelled_df = df.withColumn(
        "verdict", F.when(is_invalid, "quarantined").otherwise("accepted")
    )
    labelled_df.write.partitionBy("verdict").parquet(output_dir)
    written_df = df.sparkSession.read.schema(labelled_df.schema).parquet(output_dir)
    return written_df.filter(F.col("verdict") == "quarantined")
