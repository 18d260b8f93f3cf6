"""Declared schemas for the input tables, each stored as ``<tables_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from barolake import files
from barolake.schema import Schema, ddl
from barolake.sources.lake import require_complete
from barolake.sources.marks import WATERMARK_SCHEMA
from barolake.sources.sql import CATALOG_SCHEMA

MEASURES = ("temp_c", "pressure_mb", "precip_mm", "humidity")
MEASURE_COLUMNS = dict.fromkeys(MEASURES, "double")

_REQUEST_COLUMNS = {
    "request_id": "bigint",
    "run_utc": "timestamp_ntz",
    "location_id": "bigint",
    "q": "string",
}
_RESPONSE_COLUMNS = {"http_status": "int", "body": "string", "error_text": "string"}
_LANDED_LOCATION_COLUMNS = {
    "landing_id": "bigint",
    "run_utc": "timestamp_ntz",
    "location_name": "string",
    "location_region": "string",
    "location_country": "string",
    "location_lat": "double",
    "location_lon": "double",
}

SCHEMAS: dict[str, Schema] = {
    "ingest_runs": {"run_utc": "timestamp_ntz", "started_by": "string"},
    "ingest_marks": WATERMARK_SCHEMA,
    "source_catalog": CATALOG_SCHEMA,
    "tracked_locations": {"location_id": "bigint", "q": "string"},
    "current_responses": {**_REQUEST_COLUMNS, **_RESPONSE_COLUMNS},
    "history_responses": {**_REQUEST_COLUMNS, "dt": "date", **_RESPONSE_COLUMNS},
    "bronze_current": {
        **_LANDED_LOCATION_COLUMNS,
        "location_localtime": "string",
        "current_last_updated": "timestamp_ntz",
        **{f"current_{measure}": "double" for measure in MEASURES},
        "current_condition_text": "string",
    },
    "bronze_history": {
        **_LANDED_LOCATION_COLUMNS,
        "hour_time": "timestamp_ntz",
        **MEASURE_COLUMNS,
        "condition_text": "string",
        "update_date": "date",
        "update_hour": "int",
    },
    "reading_updates": {
        "update_id": "bigint",
        "received_utc": "timestamp_ntz",
        "location_name": "string",
        "hour_time": "timestamp_ntz",
        **MEASURE_COLUMNS,
        "wind_kph": "double",
    },
    "source_observations": {
        "id": "bigint",
        "location_name": "string",
        "requested_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
        "temperature": "double",
        "humidity": "double",
        "condition_text": "string",
        "operator_note": "string",
    },
    "warehouse_current": {
        "id": "bigint",
        "location_name": "string",
        "region_name": "string",
        "country_name": "string",
        "local_time": "timestamp_ntz",
        "latitude": "int",
        "longitude": "int",
        "condition_text": "string",
    },
    "warehouse_history": {
        "id": "bigint",
        "location_name": "string",
        "obs_date": "timestamp_ntz",
        "obs_hour": "int",
        **MEASURE_COLUMNS,
    },
}

# Fail on a null ID: the row would otherwise silently rank below all others or come out as nulls.
_CHECKED_LANDING_ID = (
    "coalesce(landing_id, raise_error('a bronze row has no id')) AS landing_id"
)


def table_path(tables_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{tables_dir}/{name}.parquet"


def has_table(spark: SparkSession, tables_dir: str, name: str) -> bool:
    """Return whether the input table exists in ``tables_dir``."""
    return files.exists(spark, table_path(tables_dir, name))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table (a single file or a partitioned directory) with its declared schema."""
    require_complete(spark, table_path(tables_dir, name))
    reader = spark.read.schema(ddl(SCHEMAS[name]))
    columns = [_CHECKED_LANDING_ID if c == "landing_id" else c for c in SCHEMAS[name]]
    return reader.parquet(table_path(tables_dir, name)).selectExpr(*columns)
