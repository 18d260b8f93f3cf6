"""Helpers for schemas declared as ordered mappings from column name to Spark SQL type."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

Schema = Mapping[str, str]


def ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for a reader or a ``CREATE TABLE`` statement."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def text_limit(data_type: str) -> int | None:
    """Return the maximum length of a ``varchar(n)`` type, or ``None`` for any other type."""
    match = re.fullmatch(r"varchar\((\d+)\)", data_type, re.IGNORECASE)
    return int(match[1]) if match else None


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema that the optimizer prunes from any plan."""
    select_list = ", ".join(
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in schema.items()
    )
    return spark.sql(f"SELECT {select_list} WHERE false")
