"""Validate the cached catalog against the source tables."""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from barolake.operators.joins import union_with_source
from barolake.schema import empty_table, text_limit
from barolake.sources.sql import ParquetDump, TableSource
from barolake.weather.tables import read_table

_REPORT_COLUMN_TYPES = {
    "table_name": "string",
    "column_name": "string",
    "status": "string",
    "n_values": "bigint",
    "n_violations": "bigint",
    "n_repeated_keys": "bigint",
}
# SQL types whose values are validated, keyed by the equivalent Spark type.
_SQL_TYPE_ALIASES = {
    "smallint": ("SMALLINT", "INT2", "SMALLSERIAL"),
    "int": ("INTEGER", "INT", "INT4", "SERIAL"),
    "bigint": ("BIGINT", "INT8", "BIGSERIAL"),
    "double": (
        "DOUBLE PRECISION",
        "DOUBLE",
        "FLOAT",
        "FLOAT4",
        "FLOAT8",
        "REAL",
        "NUMERIC",
    ),
    "boolean": ("BOOLEAN", "BOOL"),
    "date": ("DATE",),
    "timestamp_ntz": ("TIMESTAMP",),
}


def audit_source_catalog(
    spark: SparkSession, tables_dir: str, source: TableSource | None = None
) -> DataFrame:
    """Report schema drift from the catalog, with value and violation counts for each column.

    A column's status is ``listed``, ``unlisted`` (omitted from extracts) or ``gone`` (the column or
    its table no longer exists). Violations are nulls in a non-nullable column, strings over the
    declared length and values that cannot be cast to the declared type. For primary key columns,
    ``n_repeated_keys`` counts the rows that duplicate an earlier row's key.
    """
    source = source or ParquetDump(tables_dir)
    catalog: dict[str, dict[str, Row]] = {}
    # The catalog is small enough to collect: one row per table column.
    for entry in read_table(spark, tables_dir, "source_catalog").collect():
        catalog.setdefault(entry.table_name, {})[entry.column_name] = entry
    audits = {}
    for table, entries in catalog.items():
        primary_key = [name for name, entry in entries.items() if entry.is_primary_key]
        audits[table] = _audit_table(
            _read_if_present(spark, source, table, primary_key), entries, primary_key
        )
    return (
        union_with_source(audits, label="table_name")
        if audits
        else empty_table(spark, _REPORT_COLUMN_TYPES)
    )


def _read_if_present(
    spark: SparkSession, source: TableSource, table: str, primary_key: list[str]
) -> DataFrame:
    if not source.has_table(spark, table):
        return spark.range(0).drop("id")
    df = source.read(spark, table)
    return (
        source.read(spark, table, primary_key[0])
        if primary_key and primary_key[0] in df.columns
        else df
    )


def _audit_table(
    df: DataFrame, entries: dict[str, Row], primary_key: list[str]
) -> DataFrame:
    has_key = bool(primary_key) and set(primary_key) <= set(df.columns)
    n_duplicates = (
        F.count("*") - F.count_distinct(F.struct(*primary_key)) if has_key else F.lit(0)
    )

    def audit_column(name: str) -> Column:
        if name not in df.columns:
            status = "gone"
            n_values = F.lit(0)
            n_violations = F.lit(0)
        elif name not in entries:
            status = "unlisted"
            n_values = F.count(name)
            n_violations = F.lit(0)
        else:
            status, n_values = "listed", F.count(name)
            n_violations = F.count_if(_violates_catalog_entry(entries[name]))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(status).alias("status"),
            n_values.cast("bigint").alias("n_values"),
            n_violations.cast("bigint").alias("n_violations"),
            (n_duplicates if name in primary_key else F.lit(0))
            .cast("bigint")
            .alias("n_repeated_keys"),
        )

    findings = F.array(*map(audit_column, dict.fromkeys([*df.columns, *entries])))
    return df.agg(findings.alias("findings")).select(F.inline("findings"))


def _violates_catalog_entry(entry: Row) -> Column:
    value = F.col(entry.column_name)
    max_length = text_limit(entry.sql_type)
    is_too_long = F.lit(False) if max_length is None else F.length(value) > max_length
    is_missing = value.isNull() & F.lit(not entry.is_nullable)
    return is_missing | is_too_long | _violates_type(value, entry.sql_type)


def _violates_type(value: Column, sql_type: str) -> Column:
    for data_type, aliases in _SQL_TYPE_ALIASES.items():
        if sql_type.upper() in aliases:
            # Cast via string so any source type can be checked and fractions fail integer casts.
            text = F.regexp_replace(value.cast("string"), r"\.0+$", "")
            return value.isNotNull() & text.try_cast(data_type).isNull()
    return F.lit(False)
