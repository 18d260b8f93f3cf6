"""Test how responses are written with an inferred schema, using synthetic documents."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from barolake.plans.bronze.inferred import ingest_with_inferred_schema
from tests.builders import at, make_response, write_tables
from tests.comparison import assert_same_rows


@pytest.fixture
def writes_are_sorted(spark):
    """Yield a check for whether the current Spark config adds a sort to partitioned writes."""
    spark.sql(
        "CREATE TABLE probe (id bigint, part bigint) USING parquet PARTITIONED BY (part)"
    )
    explain_sql = "EXPLAIN INSERT INTO probe SELECT id, id % 2 FROM range(4)"
    yield lambda: "Sort" in spark.sql(explain_sql).first()[0]
    spark.sql("DROP TABLE probe")


@pytest.mark.parametrize("n_dates", [2, 40])
def test_writes_date_partitions_without_sorting(
    spark, tmp_path, work, monkeypatch, writes_are_sorted, n_dates
):
    expected = [(n, at(12 + 24 * (n % n_dates)), n) for n in range(80)]
    responses = [
        make_response(request_id, run_utc, {"n": n})
        for request_id, run_utc, n in expected
    ]
    tables_dir = write_tables(tmp_path / "tables", current_responses=responses)
    original_write = DataFrameWriter.parquet
    is_sorted_by_path = {}

    def spy_on_write(writer, path):
        is_sorted_by_path[path] = writes_are_sorted()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_on_write)
    ingested_df = ingest_with_inferred_schema(spark, tables_dir, work)
    assert_same_rows(ingested_df.select("request_id", "run_utc", "doc__n"), expected)
    assert (
        len(list(Path(work.path("bronze/inferred")).glob("run_utc_date=*"))) == n_dates
    )
    assert not is_sorted_by_path[work.path("bronze/inferred")]
    assert writes_are_sorted()
