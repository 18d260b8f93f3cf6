"""Read, compact and archive the partitioned bronze history."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barolake.functions.clock import to_date, time_literal
from barolake.operators.cleaning import any_null, clean_and_deduplicate
from barolake.operators.joins import (
    is_hot_key,
    lookup_join,
    union_with_source,
    union_by_name,
)
from barolake.operators.latest import latest_per_key
from barolake.scratch import temporary_tables
from barolake.sources.lake import LakeTable
from barolake.weather.layers import arrival_order
from barolake.weather.readings import READING_KEY
from barolake.weather.rules import HISTORY, HOURLY, Schedule
from barolake.weather.tables import MEASURES, read_table
from barolake.weather.workspace import BRONZE_HOUR_PARTITIONS, HOUR_DATE, Workspace

ARCHIVED_DATASET = "archived_history"

_COLUMNS = ("landing_id", *READING_KEY, *BRONZE_HOUR_PARTITIONS, *MEASURES)


def scan_bronze_time_range(
    spark: SparkSession,
    tables_dir: str,
    work: Workspace | None = None,
    start: datetime = datetime(2025, 2, 28, 22),
    end: datetime = datetime(2025, 3, 2, 3),
) -> DataFrame:
    """Return bronze rows from ``start`` to ``end`` inclusive, with typed partition columns.

    A row's date and hour partition values may be missing or wrong, so filtering relies only on
    ``hour_time``. For files with no rows in the date range, only the footer is read.
    """
    date_filter = F.col(HOUR_DATE.name).between(start.date(), end.date())
    history = _get_or_create_history_table(spark, tables_dir, work).read(date_filter)
    in_range = F.col("hour_time").between(time_literal(start), time_literal(end))
    return history.filter(in_range).select(*_COLUMNS)


def compact_bronze_history(
    spark: SparkSession, tables_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Compact the bronze history into fewer files, deduplicating by location and time."""
    bronze = _get_or_create_history_table(spark, tables_dir, work)
    bronze.rewrite(merge_versions)
    return bronze.read().select(*_COLUMNS, "n_merged")


def archive_bronze_history(
    spark: SparkSession,
    tables_dir: str,
    work: Workspace | None = None,
    schedule: Schedule = HOURLY,
    n_days: int = 7,
) -> DataFrame:
    """Archive rows dated at least ``n_days`` before the latest run; return rows from both tables.

    Rows with a null date use their run date. Each location's latest row is retained regardless of
    age, so silver is unaffected. Rows are upserted into the archive before being deleted from
    bronze, so an interruption or rerun cannot lose or duplicate them.
    """
    work = work or Workspace.fresh(spark)
    bronze = _get_or_create_history_table(spark, tables_dir, work)
    archive = work.archived_history()
    history = bronze.read()
    run_date = to_date(schedule.local(F.col("run_utc")))
    # The latest run's rows may also be archived, so persist its date as a watermark.
    watermark = work.marks().get_or_earliest(ARCHIVED_DATASET, "run_utc")
    last_run_date = F.greatest(F.max(run_date), to_date(time_literal(watermark.value)))
    with temporary_tables() as materialize:
        latest = materialize(_get_latest_per_name(history))
        as_of_date = latest.rows.agg(last_run_date).first()[0]
        work.marks().advance(watermark, as_of_date)

        update_date = F.col("update_date")
        cutoff = to_date(time_literal(as_of_date)) - n_days
        # Unlike coalescing the two dates, this predicate lets Spark prune recent partitions.
        is_expired = (update_date <= cutoff) | (
            update_date.isNull() & (run_date <= cutoff)
        )
        to_archive = lookup_join(
            history.filter(is_expired), latest, ["landing_id"], "left_anti"
        )
        # A copy is no cheaper to read than the old partitions, so materialize only to save a shuffle.
        if not latest.fits_broadcast:
            to_archive = materialize(to_archive).rows
        archive.replace_keys(to_archive, ["landing_id"])
        bronze.remove_keys(to_archive, ["landing_id"])
    combined = union_with_source(
        {"bronze": bronze.read(), "archive": archive.read()}, label="stored_in"
    )
    return combined.select(
        *dict.fromkeys(["landing_id", "stored_in", "run_utc", *_COLUMNS])
    )


def merge_versions(hours: DataFrame) -> DataFrame:
    """Keep each reading's last ingested version. For null keys, drop only copies of the same row."""
    order_by = arrival_order(hours)
    fallback_keys = {
        f"_own_{name}": F.when(any_null(READING_KEY), F.col(name)) for name in order_by
    }
    n_merged = F.sum(F.coalesce("n_merged", F.lit(1)))
    keys = [*READING_KEY, *fallback_keys, "_key_hash"]
    # Repartitioning directly on the key columns causes a second shuffle if one of them is constant.
    keyed = hours.withColumns(fallback_keys).withColumn(
        "_key_hash", F.xxhash64(*READING_KEY, *fallback_keys)
    )
    # Deduplication sorts all rows in a task, and a file split decompresses to many times its size.
    # Repartition first, except for hot keys, which have too many versions for a single task.
    is_hot = is_hot_key(keyed, keys)
    subsets = [keyed.filter(~is_hot).repartition("_key_hash"), keyed.filter(is_hot)]
    deduplicated = union_by_name(
        latest_per_key(df, keys, order_by, n_merged=n_merged) for df in subsets
    )
    return deduplicated.drop(*fallback_keys, "_key_hash")


def _get_latest_per_name(hours: DataFrame) -> DataFrame:
    """Return the ``landing_id`` silver would select and the maximum ``run_utc`` per location name.

    Silver excludes rows with a null name, so they get a null ID, but their runs are still included.
    """
    recency_rules = replace(
        HISTORY, fields=tuple(f for f in HISTORY.fields if f.name in HISTORY.recency)
    )
    latest = clean_and_deduplicate(
        hours,
        recency_rules,
        arrival_order(hours),
        keep=[HISTORY.key, "run_utc"],
        run_utc=F.max("run_utc"),
    )
    retained_id = F.when(F.col(HISTORY.key).isNotNull(), F.col("landing_id"))
    return latest.select(retained_id.alias("landing_id"), "run_utc")


def _get_or_create_history_table(
    spark: SparkSession, tables_dir: str, work: Workspace | None
) -> LakeTable:
    bronze = (work or Workspace.fresh(spark)).bronze_history()
    return bronze.create_if_absent(read_table(spark, tables_dir, "bronze_history"))
