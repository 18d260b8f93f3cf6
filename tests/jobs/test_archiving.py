"""Test which rows the archive job moves and how many rows it scans."""

from barolake.plans.bronze.upkeep import archive_bronze_history
from barolake.sources.lake import LakeTable
from barolake.weather.tables import read_table
from barolake.weather.workspace import RUN_DATE
from tests.builders import at, write_tables
from tests.comparison import assert_same_rows
from tests.counters import counting_rows


def hour(landing_id: int, name: str | None, day: int | None, run_day: int) -> dict:
    return {
        "landing_id": landing_id,
        "location_name": name,
        "update_date": day and at(0, day).date(),
        "update_hour": 4,
        "run_utc": at(7, run_day),
    }


def archive_and_get_placement(spark, tables_dir, work):
    return archive_bronze_history(spark, tables_dir, work).select(
        "landing_id", "stored_in"
    )


def test_scans_recent_partitions_once(spark, tmp_path, work):
    bronze_rows = [hour(0, "A", 1, 1), *(hour(n, "A", 9, 9) for n in range(1, 200))]
    tables_dir = write_tables(tmp_path, bronze_history=bronze_rows)
    work.bronze_history().create_if_absent(
        read_table(spark, tables_dir, "bronze_history")
    )
    with counting_rows(spark) as counts:
        placement_df = archive_and_get_placement(spark, tables_dir, work)
    assert len(bronze_rows) <= counts.read < 1.5 * len(bronze_rows)
    assert_same_rows(
        placement_df, [(0, "archive"), *((n, "bronze") for n in range(1, 200))]
    )


def test_handles_missing_names_null_dates_and_duplicates(
    spark, tmp_path, work, either_join
):
    to_archive = [
        *[hour(1, "A", 2, 2)] * 2,
        hour(2, "A", None, 2),
        hour(3, None, 1, run_day=9),
    ]
    to_archive += [hour(9, "B", 1, 1) | {"update_hour": 300}]
    to_retain = [hour(4, "A", None, 3), hour(5, "A", 3, 3), *[hour(6, "", None, 1)] * 2]
    to_retain += [hour(7, "B", 1, 1)]
    assert_same_rows(
        archive_and_get_placement(
            spark, write_tables(tmp_path, bronze_history=to_archive + to_retain), work
        ),
        [
            (row["landing_id"], "archive" if row in to_archive else "bronze")
            for row in to_archive + to_retain
        ],
    )


def test_latest_run_sets_cutoff_even_if_it_ingested_only_old_data(
    spark, tmp_path, work
):
    bronze_rows = [hour(1, "A", 2, 2), hour(2, "A", 3, 3), hour(3, "A", 1, run_day=9)]
    placement_df = archive_and_get_placement(
        spark, write_tables(tmp_path, bronze_history=bronze_rows), work
    )
    assert_same_rows(placement_df, [(1, "archive"), (2, "bronze"), (3, "archive")])


def test_archives_history_with_different_partitioning(spark, tmp_path, work):
    tables_dir = write_tables(
        tmp_path, bronze_history=[hour(1, "A", 1, 1), hour(2, "A", 9, 9)]
    )
    bronze_table = work.bronze_history()
    table_by_run_date = LakeTable(
        spark, bronze_table.path, bronze_table.schema, [RUN_DATE]
    )
    table_by_run_date.create_if_absent(read_table(spark, tables_dir, "bronze_history"))
    assert_same_rows(
        archive_and_get_placement(spark, tables_dir, work),
        [(1, "archive"), (2, "bronze")],
    )


def test_archives_nothing_when_history_is_empty(spark, empty_dir, work):
    assert archive_and_get_placement(spark, empty_dir, work).isEmpty()
