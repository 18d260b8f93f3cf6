"""Ingest documents with schema inference, so that new API fields become columns.

Each field is stored in a column named ``<field>:<kind>``. Runs that infer different types therefore
write separate columns, so Spark can merge the schemas. These columns are coalesced on read.
"""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barolake import files
from barolake.operators.json_walk import explode_typed_items
from barolake.schema import empty_table
from barolake.scratch import staged
from barolake.session import unsorted_writes
from barolake.sources.lake import LakeTable
from barolake.weather.documents import (
    HOURS_PATH,
    has_success_status,
    read_all_responses,
    read_distinct_responses,
)
from barolake.weather.workspace import RUN_DATE, Workspace

_FIXED_COLUMN_TYPES = {
    "endpoint": "string",
    "run_utc": "timestamp_ntz",
    "request_id": "bigint",
    "hour_pos": "int",
    "other_fields": "map<string,string>",
}
# Column kind -> (Spark type, value kinds it can store losslessly), from narrowest to widest.
_TYPE_WIDENING_RULES = {
    "boolean": ("boolean", {"boolean"}),
    "int": ("bigint", {"int"}),
    "long": ("bigint", {"int", "long"}),
    "double": ("double", {"int", "double"}),
    "string": ("string", {"boolean", "int", "long", "double", "string"}),
}


def ingest_with_inferred_schema(
    spark: SparkSession,
    tables_dir: str,
    work: Workspace | None = None,
    max_columns: int = 500,
) -> DataFrame:
    """Ingest new responses with one column per field and return the full table.

    History documents produce one row per hour. Column names are ``hour`` or ``doc`` followed by the
    field's key path, joined with ``__``. Each column uses the type that fits the most values in the
    batch; arrays are stored as JSON strings. Incompatible values, and fields outside the
    ``max_columns`` most frequent, are kept as strings in the JSON object ``other_fields``. A field
    whose type changes between batches is read as the narrowest lossless common type.
    """
    table = (work or Workspace.fresh(spark)).table(
        "bronze/inferred", _FIXED_COLUMN_TYPES, [RUN_DATE]
    )
    existing = table.read_partitions_of(read_all_responses(spark, tables_dir))
    responses = read_distinct_responses(spark, tables_dir).filter(has_success_status())
    new_responses = responses.join(existing, ["request_id", "endpoint"], "left_anti")
    bodies = new_responses.select("endpoint", "run_utc", "request_id", "body")
    with staged(explode_typed_items(bodies, "body", HOURS_PATH, "hour")) as parsed:
        flattened = _cells_to_columns(parsed, _infer_field_types(parsed, max_columns))
        with_run_date = flattened.withColumn(RUN_DATE.name, F.expr(RUN_DATE.expression))
        # Sorting by date is too costly: these wide rows are many times larger than the staged files.
        with unsorted_writes(spark):
            with_run_date.write.mode("append").partitionBy(RUN_DATE.name).parquet(
                table.path
            )
    return _read_with_merged_schema(table)


def _infer_field_types(df: DataFrame, max_columns: int) -> dict[str, str]:
    """Infer the kinds of the most frequent fields, collecting at most ``max_columns`` rows."""
    kind_counts = [
        F.count_if(F.col("kind") == kind).alias(kind) for kind in _TYPE_WIDENING_RULES
    ]
    field_stats = (
        df.select(F.inline("cells"))
        .groupBy("name")
        .agg(F.count("*").alias("n"), *kind_counts)
    )
    field_kinds = {}
    for field in field_stats.orderBy(F.desc("n"), "name").limit(max_columns).collect():
        n_compatible = {
            kind: sum(field[k] for k in accepted_kinds)
            for kind, (_, accepted_kinds) in _TYPE_WIDENING_RULES.items()
        }
        n_compatible["string"] = field["string"]
        field_kinds[field["name"]] = max(n_compatible, key=n_compatible.get)
    return field_kinds


def _cells_to_columns(df: DataFrame, field_kinds: Mapping[str, str]) -> DataFrame:
    compatible_pairs = [
        f"{name}:{value_kind}"
        for name, kind in field_kinds.items()
        for value_kind in _TYPE_WIDENING_RULES[kind][1]
    ]

    def is_compatible(cell: Column) -> Column:
        return F.concat_ws(":", cell["name"], cell["kind"]).isin(compatible_pairs)

    def build_value_map(compatible: bool) -> Column:
        cells = F.filter("cells", lambda cell: is_compatible(cell) == compatible)
        return F.map_from_entries(
            F.transform(cells, lambda cell: cell.dropFields("kind"))
        )

    field_exprs = [
        f"{_TYPE_WIDENING_RULES[kind][0]}(cells['{c}']) AS `{c}:{kind}`"
        for c, kind in field_kinds.items()
    ]
    with_value_maps = df.withColumns(
        {
            "cells": build_value_map(compatible=True),
            "other_fields": build_value_map(compatible=False),
        }
    )
    return with_value_maps.selectExpr(*_FIXED_COLUMN_TYPES, *field_exprs)


def _read_with_merged_schema(table: LakeTable) -> DataFrame:
    if not any(
        name.startswith(RUN_DATE.name)
        for name in files.list_dir(table.spark, table.path)
    ):
        return empty_table(table.spark, _FIXED_COLUMN_TYPES)
    df = table.spark.read.option("mergeSchema", True).parquet(table.path)
    stored_kinds = defaultdict(list)
    for name, kind in sorted(
        column.split(":") for column in df.columns if ":" in column
    ):
        stored_kinds[name].append(kind)
    field_exprs = []
    for name, kinds in stored_kinds.items():
        common_type = next(
            data_type
            for data_type, accepted_kinds in _TYPE_WIDENING_RULES.values()
            if accepted_kinds.issuperset(kinds)
        )
        casts = ", ".join(f"{common_type}(`{name}:{kind}`)" for kind in kinds)
        field_exprs.append(f"coalesce({casts}) AS `{name}`")
    other_fields_expr = "nullif(to_json(other_fields), '{}') AS other_fields"
    return df.selectExpr(
        "endpoint", "run_utc", "request_id", "hour_pos", *field_exprs, other_fields_expr
    )
