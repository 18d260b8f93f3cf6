"""Parse API responses into flat snapshot and hourly rows, without joins or shuffles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barolake.functions.clock import to_date, parse_time
from barolake.operators.joins import union_with_source
from barolake.operators.nested import get_value_at_path, flatten, parse_json_objects
from barolake.schema import ddl
from barolake.weather.rules import HOURLY, Schedule
from barolake.weather.tables import MEASURE_COLUMNS, read_table

# The two API endpoints and their response tables.
CURRENT_ENDPOINT = "current.json"
HISTORY_ENDPOINT = "history.json"
RESPONSE_TABLES = {
    CURRENT_ENDPOINT: "current_responses",
    HISTORY_ENDPOINT: "history_responses",
}

# An hourly row is keyed by its request id and array position; a higher key is more recent.
HOUR_ID = ("request_id", "hour_pos")

_WEATHER_DDL = f"{ddl(MEASURE_COLUMNS)}, condition struct<text string>"
_LOCATION_DDL = (
    "location struct<name string, region string, country string, lat double, lon double, "
    "localtime string>"
)
_SNAPSHOT_DDL = f"{_LOCATION_DDL}, current struct<last_updated string, {_WEATHER_DDL}>"
# Only the first day in a history document corresponds to the requested date.
HOURS_PATH = ("forecast", "forecastday", 0, "hour")


def read_responses(spark: SparkSession, tables_dir: str, endpoint: str) -> DataFrame:
    """Read the recorded responses for one endpoint."""
    return read_table(spark, tables_dir, RESPONSE_TABLES[endpoint])


def read_all_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union the responses from both endpoints, with the source in an ``endpoint`` column."""
    tables = {name: read_responses(spark, tables_dir, name) for name in RESPONSE_TABLES}
    return union_with_source(tables, label="endpoint")


def read_distinct_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read and deduplicate the responses from both endpoints. This shuffles the response bodies."""
    return read_all_responses(spark, tables_dir).dropDuplicates(
        ["request_id", "endpoint"]
    )


def has_success_status() -> Column:
    """Return whether the HTTP status is below 400."""
    return F.col("http_status") < 400


def succeeded() -> Column:
    """Return whether a response was successfully parsed into a document."""
    return F.col("outcome") == "ok"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response body, adding ``document`` and ``outcome`` columns.

    The outcome is ``no_connection``, ``http_error``, ``not_json`` or ``ok``. The document is null
    unless the outcome is ``ok``.
    """
    outcome = (
        F.when(F.col("http_status").isNull(), "no_connection")
        .when(~has_success_status(), "http_error")
        .when(F.col("document").isNull(), "not_json")
        .otherwise("ok")
    )
    parsed_df = parse_json_objects(
        responses, F.when(has_success_status(), F.col("body")), "document"
    )
    return parsed_df.withColumn("outcome", outcome)


def extract_hours(document: Column) -> Column:
    """Extract the array of hourly objects from a history document."""
    return get_value_at_path(document, HOURS_PATH, "array<variant>")


def snapshots(responses: DataFrame) -> DataFrame:
    """Flatten current-conditions responses and add ``outcome``. Failures have null fields."""
    fields = flatten(F.col("document"), StructType.fromDDL(_SNAPSHOT_DDL))
    fields["current_last_updated"] = parse_time(fields["current_last_updated"])
    return parse_responses(responses).withColumns(fields).drop("document")


def explode_hours(responses: DataFrame) -> DataFrame:
    """Explode each history response into one row per hour, with its location fields.

    A response without hours yields one row of nulls. Only failed responses keep their ``body``.
    """
    document = F.col("document")
    parsed_df = parse_responses(responses).withColumns(
        flatten(document, StructType.fromDDL(_LOCATION_DDL))
        | {"body": F.when(~succeeded(), F.col("body"))}
    )
    # Extract all timestamps up front, so hours dropped by a time filter are never fully decoded.
    time_strings = get_value_at_path(
        document, HOURS_PATH, "array<struct<time string>>"
    )["time"]
    times = F.transform(time_strings, parse_time)
    hours = F.arrays_zip(times.alias("time"), extract_hours(document).alias("fields"))
    exploded_df = parsed_df.select(
        "*", F.posexplode_outer(hours).alias("hour_pos", "hour")
    )
    time = F.col("hour.time")
    return exploded_df.withColumns(
        flatten(F.col("hour.fields"), StructType.fromDDL(_WEATHER_DDL))
        | {"hour_time": time, "update_date": to_date(time), "update_hour": F.hour(time)}
    ).drop("document", "hour")


def in_window(schedule: Schedule = HOURLY) -> Column:
    """Return whether a row's hour is within its run's extraction window."""
    return schedule.covers(F.col("run_utc"), F.col("hour_time"))


def window_hours(responses: DataFrame, schedule: Schedule = HOURLY) -> DataFrame:
    """Return each history response's hourly rows that are within its run's extraction window."""
    return explode_hours(responses.filter(has_success_status())).filter(
        in_window(schedule)
    )


def parse_hours_and_failures(
    responses: DataFrame, schedule: Schedule = HOURLY
) -> DataFrame:
    """Parse history responses once, returning both in-window hourly rows and failed responses."""
    return explode_hours(responses).filter(~succeeded() | in_window(schedule))
