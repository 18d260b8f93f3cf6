"""Jobs that replay stored tables as files, in arrival order, through a streaming query."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barolake.sources.lake import LakeTable, View
from barolake.streaming.landed import append_new_observations, keep_region_windows
from barolake.streaming.replay import replay
from barolake.streaming.responses import (
    keep_latest_conditions,
    merge_hours_into_bronze,
    pair_endpoints,
    track_outages,
)
from barolake.weather.documents import RESPONSE_TABLES
from barolake.weather.tables import read_table
from barolake.weather.workspace import Workspace


def stream_history_to_bronze(
    spark: SparkSession, tables_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Stream the history responses and return the resulting hourly bronze readings."""
    return _replay(
        spark, tables_dir, work, merge_hours_into_bronze, "history_responses"
    )


def stream_latest_conditions(
    spark: SparkSession, tables_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Stream the responses and return the latest conditions for each location."""
    return _replay(spark, tables_dir, work, keep_latest_conditions, "current_responses")


def stream_failure_sessions(
    spark: SparkSession, tables_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Stream the responses and return the outages for each location."""
    return _replay(spark, tables_dir, work, track_outages, "current_responses")


def stream_pair_endpoints(
    spark: SparkSession, tables_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Stream both endpoints and pair each run's current conditions with its hourly reading."""
    return _replay(spark, tables_dir, work, pair_endpoints, *RESPONSE_TABLES.values())


def stream_new_observations(
    spark: SparkSession, tables_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Stream the bronze snapshots and return one row per weather service update."""
    return _replay(spark, tables_dir, work, append_new_observations, "bronze_current")


def stream_region_windows(
    spark: SparkSession, tables_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Stream the bronze readings and return three-hour sliding window aggregates per region."""
    return _replay(spark, tables_dir, work, keep_region_windows, "bronze_history")


def _replay(
    spark: SparkSession,
    tables_dir: str,
    work: Workspace | None,
    streaming_job: Callable[..., LakeTable | View],
    *table_names: str,
) -> DataFrame:
    tables = {name: read_table(spark, tables_dir, name) for name in table_names}
    return replay(work or Workspace.fresh(spark), streaming_job, tables).read()
