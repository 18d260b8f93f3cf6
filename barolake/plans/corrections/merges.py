"""Merge re-fetched values into stored readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barolake.operators.cleaning import any_null, drop_null_keys
from barolake.operators.latest import latest_per_key
from barolake.operators.merging import update_cells, upsert_cells, upsert_rows
from barolake.session import run_concurrently
from barolake.sources.lake import LakeTable, by_date
from barolake.weather.documents import (
    HISTORY_ENDPOINT,
    HOUR_ID,
    explode_hours,
    read_responses,
)
from barolake.weather.readings import READING_KEY, read_measures
from barolake.weather.tables import MEASURES, SCHEMAS, read_table
from barolake.weather.workspace import Workspace


def update_readings_by_key(
    spark: SparkSession, tables_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Return bronze rows with non-null update values applied. Quarantine updates sharing a key."""
    history = read_table(spark, tables_dir, "bronze_history")
    updated, rejected = update_cells(
        history.select("landing_id", *READING_KEY, *MEASURES),
        read_table(spark, tables_dir, "reading_updates"),
        READING_KEY,
        "update_id",
    )
    _quarantine_updates(work or Workspace.fresh(spark), "ambiguous_updates", rejected)
    return updated


def upsert_readings(
    spark: SparkSession, tables_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Upsert readings, updating existing rows column by column and inserting new ones."""
    work = work or Workspace.fresh(spark)
    updates = read_table(spark, tables_dir, "reading_updates")
    target, _ = run_concurrently(
        spark,
        lambda: _get_or_create_readings_table(work, tables_dir),
        lambda: _quarantine_updates(
            work, "keyless_updates", updates.filter(any_null(READING_KEY))
        ),
    )
    target.merge(
        drop_null_keys(updates, READING_KEY).dropDuplicates(["update_id"]),
        lambda existing, batch: upsert_cells(
            existing, batch, READING_KEY, MEASURES, "update_id"
        ),
    )
    return target.read()


def backfill_history_days(
    spark: SparkSession, tables_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Upsert every hour of the fetched days into the readings table, replacing entire rows."""
    target = _get_or_create_readings_table(work or Workspace.fresh(spark), tables_dir)
    hours = explode_hours(read_responses(spark, tables_dir, HISTORY_ENDPOINT))
    versions = drop_null_keys(hours, READING_KEY).select(
        *READING_KEY, *HOUR_ID, *MEASURES
    )
    target.merge(
        latest_per_key(versions, READING_KEY, HOUR_ID).drop(*HOUR_ID),
        lambda existing, batch: upsert_rows(existing, batch, READING_KEY).withColumn(
            "n_updates", F.lit(0)
        ),
    )
    return target.read().drop("n_updates")


def _get_or_create_readings_table(work: Workspace, tables_dir: str) -> LakeTable:
    """Return the date-partitioned readings table, seeding it from bronze if it does not exist.

    ``n_updates`` and ``change_kind`` record how the last merge into a partition affected each row.
    """
    audit_defaults = {
        "n_updates": F.lit(0).cast("bigint"),
        "change_kind": F.lit("kept"),
    }
    readings = read_measures(work.spark, tables_dir).withColumns(audit_defaults)
    table = work.table("silver/readings", dict(readings.dtypes), [by_date("hour_time")])
    return table.create_if_absent(readings)


def _quarantine_updates(work: Workspace, name: str, updates: DataFrame) -> None:
    table = work.table(f"set_aside/{name}", SCHEMAS["reading_updates"], partition_by=[])
    table.append_missing(updates, ["update_id"])
