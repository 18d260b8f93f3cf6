from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from barolake.schema import ddl
from barolake.sources.lake import LakeTable, IncompleteWriteError, by_bucket
from barolake.sources.marks import WATERMARK_SCHEMA, MarkStore, UnknownDatasetError
from tests.builders import at
from tests.comparison import assert_same_rows
from tests.counters import counting_rows
from tests.stops import SimulatedCrash, stopping_at

SCHEMA = {"name": "string", "hour": "tinyint", "version": "int"}
INITIAL_ROWS = [("a", 1, 0), ("b", 1, 0), ("a", 2, 0), ("a", None, 0)]


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), ddl(SCHEMA))


@pytest.fixture
def table(spark, tmp_path, rows):
    hourly_table = LakeTable(spark, str(tmp_path / "table"), SCHEMA, ["hour"])
    return hourly_table.create_if_absent(rows(*INITIAL_ROWS))


def list_parquet_files(table: LakeTable, partition_dir: str) -> set[Path]:
    return set(Path(table.path, partition_dir).glob("*.parquet"))


def test_bucketed_table_round_trips_arbitrary_string_keys(spark, tmp_path, rows):
    records = [(name, 1, 0) for name in ["007", "", None, "a/b=c%", "Río ", "x" * 400]]
    table = LakeTable(spark, str(tmp_path / "table"), SCHEMA, [by_bucket("name")])
    assert table.read().isEmpty()
    assert_same_rows(table.create_if_absent(rows(*records)).read(), records)


def test_string_partition_column_is_rejected(spark):
    with pytest.raises(ValueError, match="by_bucket"):
        LakeTable(spark, "unused", SCHEMA, ["name"])


def test_existing_table_is_not_recreated(table, rows):
    assert_same_rows(table.create_if_absent(rows(("z", 9, 9))).read(), INITIAL_ROWS)
    assert table.read().dtypes == list(SCHEMA.items())


def test_only_affected_partitions_are_replaced(table, rows):
    table.replace_partitions(rows())
    table.replace_partitions(rows(("z", 1, 1)))
    assert_same_rows(table.read(), [("z", 1, 1), *INITIAL_ROWS[2:]])


def test_upsert_preserves_other_rows_and_skips_unaffected_partitions(table, rows):
    unaffected_files = list_parquet_files(table, "hour=2")
    updates_df = rows(("a", 1, 1), ("b", 1, -1), ("c", None, 1))
    table.upsert_latest(updates_df, ["name", "hour"], ["version"])
    assert_same_rows(table.read(), [("a", 1, 1), ("c", None, 1), *INITIAL_ROWS[1:]])
    assert list_parquet_files(table, "hour=2") == unaffected_files
    assert not any(Path(table.path, "_journal").iterdir())


def test_append_missing_is_idempotent_and_preserves_existing_files(table, rows):
    files_before = list_parquet_files(table, "hour=1")
    for _ in range(2):
        table.append_missing(
            rows(("a", None, 5), ("c", 1, 5), ("c", 1, 5)), ["name", "hour"]
        )
    assert_same_rows(table.read(), [*INITIAL_ROWS, ("c", 1, 5)])
    assert files_before < list_parquet_files(table, "hour=1")


def test_full_rewrite_clears_stale_partitions(table):
    table.rewrite(lambda df: df.filter("hour = 2"))
    assert_same_rows(table.read(), [("a", 2, 0)])


def test_rewrite_scans_table_and_journal_once_each(spark, table):
    with counting_rows(spark) as counts:
        table.rewrite(lambda df: df)
    assert counts.read == 2 * len(INITIAL_ROWS)
    assert_same_rows(table.read(), INITIAL_ROWS)


def test_empty_partition_is_not_cleared_again(table):
    table.rewrite(lambda df: df.filter("hour = 2"))
    with patch.object(LakeTable, "_overwrite_with_nothing") as mock_clear:
        table.rewrite(lambda df: df)
    mock_clear.assert_not_called()
    assert_same_rows(table.read(), [("a", 2, 0)])


def test_rewrite_can_delete_all_rows_when_path_has_special_characters(
    spark, tmp_path, rows
):
    table = LakeTable(spark, f"file://{tmp_path}/Río 5% #1+", SCHEMA, ["hour"])
    table.create_if_absent(rows(*INITIAL_ROWS))
    for _ in range(2):
        table.rewrite(lambda df: df.filter("version > 0"))
        assert table.read().isEmpty()


def test_recovering_interrupted_rewrite_clears_only_stale_partitions(table):
    with stopping_at(LakeTable, "_overwrite_with_nothing"):
        table.rewrite(lambda df: df.filter("hour IS DISTINCT FROM 2"))
    table.recover()
    assert_same_rows(table.read(), [*INITIAL_ROWS[:2], INITIAL_ROWS[3]])


def test_failed_rewrite_leaves_table_unchanged(table):
    with pytest.raises(PySparkException):
        table.rewrite(lambda df: df.withColumn("version", F.raise_error("broken")))
    table.recover()
    assert_same_rows(table.read(), INITIAL_ROWS)


def test_partition_lost_in_interrupted_commit_is_restored(table, rows):
    with stopping_at(LakeTable, "_overwrite"):
        table.upsert_latest(rows(("a", 1, 1)), ["name", "hour"], ["version"])
    # Simulate the worst-case crash: old files deleted, new files not yet moved into place.
    for file in list_parquet_files(table, "hour=1"):
        file.unlink()
    table.upsert_latest(rows(("c", 1, 1)), ["name", "hour"], ["version"])
    table.recover()
    assert_same_rows(table.read(), [("a", 1, 1), ("c", 1, 1), *INITIAL_ROWS[1:]])


def test_initial_load_is_rerun_when_commit_markers_are_missing(table, rows):
    # Simulate a crash partway through the commit.
    markers = [Path(table.path, name) for name in ("_SUCCESS", "_SEEDED")]
    for file in [*list_parquet_files(table, "hour=2"), *markers]:
        file.unlink()
    for operation in (table.read, lambda: table.append(rows(("z", 9, 9)))):
        with pytest.raises(IncompleteWriteError):
            operation()
    assert_same_rows(table.create_if_absent(rows(*INITIAL_ROWS)).read(), INITIAL_ROWS)


def test_interrupted_overwrite_prevents_reads_until_recovery(table, rows):
    with stopping_at(LakeTable, "_overwrite"):
        table.replace_partitions(rows(("z", 1, 1)))
    with pytest.raises(IncompleteWriteError):
        table.read()
    table.recover()
    assert_same_rows(table.read(), [("z", 1, 1), *INITIAL_ROWS[2:]])


def test_rows_are_partitioned_only_when_journal_is_applied(table):
    with stopping_at(LakeTable, "_overwrite"):
        table.rewrite(lambda df: df.filter("hour IS DISTINCT FROM 2").repartition(3))
    assert not list(Path(table.path, "_journal").rglob("hour=*"))
    table.recover()
    assert_same_rows(table.read(), [*INITIAL_ROWS[:2], INITIAL_ROWS[3]])
    assert len(list_parquet_files(table, "hour=1")) == 1


def test_bucket_count_can_change(spark, tmp_path, rows):
    def open_bucketed_table(n_buckets):
        return LakeTable(spark, str(tmp_path), SCHEMA, [by_bucket("name", n_buckets)])

    open_bucketed_table(2).create_if_absent(rows(*((name, 1, 0) for name in "abcdef")))
    for version in (1, 2):
        open_bucketed_table(5).replace_keys(rows(("a", 1, version)), ["name"])
    assert_same_rows(
        open_bucketed_table(5).read(),
        [("a", 1, 2), *((name, 1, 0) for name in "bcdef")],
    )
    assert not list(tmp_path.glob("bucket_of_2=*/*.parquet"))


@pytest.fixture
def marks(spark, tmp_path):
    entries = [("feed", "time", at(1)), ("other", "t", at(0))]
    initial_df = spark.createDataFrame(entries, ddl(WATERMARK_SCHEMA))
    return MarkStore(spark, str(tmp_path / "marks")).register(initial_df)


def test_watermark_advances_monotonically(marks):
    watermark = marks.advance(marks.get("feed"), at(1))
    with pytest.raises(ValueError, match="earlier"):
        marks.advance(watermark, at(0))
    with pytest.raises(TypeError):
        marks.advance(watermark, None)
    with pytest.raises(UnknownDatasetError):
        marks.get("unheard of")
    marks.advance(watermark, date(2025, 3, 10))
    marks.advance(watermark, at(2.5))
    assert_same_rows(
        marks.read(), [("feed", "time", datetime(2025, 3, 10)), ("other", "t", at(0))]
    )


def test_watermark_advances_only_after_sink_succeeds(spark, marks):
    source_df = spark.createDataFrame(
        [(at(0),), (at(1),), (None,), (at(2.5),)], "time timestamp_ntz"
    )

    def failing_sink(_df):
        raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        marks.land_increment(marks.get("feed"), source_df, "time", failing_sink)
    written_batches = []
    for _ in range(2):
        watermark = marks.get("feed")
        marks.land_increment(
            watermark,
            source_df,
            "time",
            lambda df: written_batches.append(df.collect()),
        )
    assert written_batches == [[(at(2.5),)]]
    assert marks.get("feed").value == at(2.5)
