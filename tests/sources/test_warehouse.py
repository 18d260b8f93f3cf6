"""Tests for catalog- and JDBC-backed warehouse tables and SQL database extracts."""

import uuid

import pytest
from pyspark.sql import functions as F

from barolake.sources.sql import (
    CatalogEntry,
    Database,
    UnknownTableError,
    extract,
    find_table,
)
from barolake.sources.warehouse import CatalogTable, DatabaseTable, NamedTable
from barolake.weather.tables import read_table
from tests.builders import at
from tests.comparison import assert_same_rows

SCHEMA = {
    "id": "bigint",
    "name": "varchar(5)",
    "time": "timestamp_ntz",
    "value": "double",
}
EXISTING_ROW = (7, "old", at(1), None)


@pytest.fixture(params=["catalog", "named", "database"])
def open_table(request, spark, tmp_path, database):
    table_dir = str(tmp_path / "it's a folder")
    if request.param == "catalog":
        return lambda: CatalogTable(spark, "readings", SCHEMA, table_dir)
    if request.param == "named":
        name = f"mart.readings_{uuid.uuid4().hex}"
        return lambda: NamedTable(spark, name, SCHEMA, table_dir)
    return lambda: DatabaseTable(spark, "readings", SCHEMA, table_dir, database)


@pytest.fixture
def rows(spark):
    schema = "id long, name string, time timestamp_ntz, value double"
    return lambda *values: spark.createDataFrame(list(values), schema)


def test_new_table_is_empty_and_ids_start_at_one(open_table, rows):
    table = open_table().create_if_absent()
    assert table.read().isEmpty()
    table.load(rows(EXISTING_ROW).drop("id"), order=["name"])
    assert_same_rows(open_table().create_if_absent().read(), [(1, *EXISTING_ROW[1:])])


def test_load_continues_id_sequence_and_quarantines_overlong_strings(open_table, rows):
    table = open_table().create_if_absent(rows(EXISTING_ROW))
    batch_df = rows(*((0, name, at(4), 1.5) for name in ["ñandú", "a", "five  "])).drop(
        "id"
    )
    for _ in range(2):
        table.load(batch_df, order=["name"])
    assert_same_rows(
        table.read().select("id", "name"),
        [(7, "old"), (8, "a"), (9, "ñandú"), (10, "a"), (11, "ñandú")],
    )
    assert_same_rows(table.rejects.read(), [("five  ", at(4), 1.5)])
    assert_same_rows(
        table.lacks(batch_df, ["name", "time"]).select("name"), [("five  ",)]
    )


def test_failed_append_leaves_no_partial_data(open_table, rows):
    table = open_table().create_if_absent(rows(EXISTING_ROW))
    partly_invalid_df = rows(*((n, "x" * (n - 14), at(4), 0.0) for n in range(15, 21)))
    with pytest.raises(Exception, match="(?i)length"):
        table.append(partly_invalid_df)
    assert_same_rows(table.read(), [EXISTING_ROW])


def test_table_can_be_overwritten_with_rows_derived_from_itself(open_table, rows):
    table = open_table().create_if_absent(rows(EXISTING_ROW, (8, "new", at(1), 1.0)))
    table.replace(table.read().filter("id = 7"))
    assert_same_rows(table.read(), [EXISTING_ROW])


def test_dropped_catalog_table_is_reregistered_with_latest_data(spark, tmp_path, rows):
    table = CatalogTable(spark, "readings", SCHEMA, str(tmp_path)).create_if_absent()
    table.replace(rows(EXISTING_ROW))
    spark.sql(f"DROP TABLE {table.name}")
    assert_same_rows(table.create_if_absent().read(), [EXISTING_ROW])


def test_existing_catalog_table_keeps_its_schema_and_data(spark, tmp_path, rows):
    schema = "note string, value double, time timestamp_ntz, id bigint, name string"
    spark.sql(
        f"CREATE TABLE their_readings ({schema}) USING parquet PARTITIONED BY (name)"
    )
    spark.sql("INSERT INTO their_readings VALUES ('theirs', 1.0, NULL, 40, 'a')")
    table = NamedTable(spark, "default.their_readings", SCHEMA, str(tmp_path))
    table.create_if_absent(rows(EXISTING_ROW)).load(
        rows(EXISTING_ROW).drop("id"), order=["name"]
    )
    stored_df = spark.table("their_readings").select("id", "name", "note")
    assert_same_rows(stored_df, [(40, "a", "theirs"), (41, "old", None)])


def test_identity_column_generates_ids_and_stays_in_sync(
    spark, tmp_path, database, rows
):
    identity_column = (
        '"id" bigint GENERATED BY DEFAULT AS IDENTITY (START WITH 50) PRIMARY KEY'
    )
    data_columns = '"name" varchar(5), "time" timestamp, "value" double'
    database.transact(
        spark, [f"CREATE TABLE mart.readings ({identity_column}, {data_columns})"]
    )
    table = DatabaseTable(spark, "mart.readings", SCHEMA, str(tmp_path), database)
    loaded_df = table.load(
        rows((0, "b", at(4), 1.0), (0, "a", at(4), 1.0)).drop("id"), ["name"]
    )
    assert_same_rows(loaded_df.select("id", "name"), [(50, "a"), (51, "b")])
    database.transact(spark, ["""INSERT INTO mart.readings ("name") VALUES ('c')"""])
    assert table.last_id() == 52


def test_append_deduplicates_rows_from_task_retries(spark, tmp_path, database, rows):
    table = DatabaseTable(
        spark, "readings", SCHEMA, str(tmp_path), database
    ).create_if_absent()
    table.append(rows(EXISTING_ROW, EXISTING_ROW))
    assert_same_rows(table.read(), [EXISTING_ROW])


def test_extract_partitions_by_key_and_pushes_down_filters(
    spark, tmp_path, database, rows
):
    source_df = rows(*((n * n, "a", at(3 + n), 0.0) for n in range(9)))
    DatabaseTable(spark, "readings", SCHEMA, str(tmp_path), database).create_if_absent(
        source_df
    )
    extracted_df = extract(
        spark, database, CatalogEntry("readings", ("time", "id"), ("id",))
    )
    recent_df = extracted_df.filter(
        F.expr("time > TIMESTAMP_NTZ '2025-03-09 09:00:00'")
    )
    assert extracted_df.rdd.getNumPartitions() == database.connections
    assert (
        "GreaterThan(time" in recent_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(recent_df, [(at(10), 49), (at(11), 64)])


def test_catalog_can_be_read_from_database_metadata(spark, database):
    database.transact(
        spark,
        [
            "CREATE TABLE oldxtown (id int PRIMARY KEY)",
            "CREATE TABLE old_town (id bigint PRIMARY KEY, name varchar(9) DEFAULT 'none', "
            "twin int NOT NULL REFERENCES oldxtown)",
        ],
    )
    catalog = database.catalog(spark, ["old_town"])
    assert_same_rows(
        catalog,
        [
            ("old_town", "ID", 1, "BIGINT", False, None, True, ""),
            ("old_town", "NAME", 2, "VARCHAR(9)", True, "'none'", False, ""),
            ("old_town", "TWIN", 3, "INTEGER", False, None, False, "OLDXTOWN.ID"),
        ],
    )
    entry = find_table(catalog, "old_town")
    assert extract(spark, database, entry).columns == ["ID", "NAME", "TWIN"]
    with pytest.raises(UnknownTableError):
        database.catalog(spark, ["new_town"])


def test_find_table_raises_for_unknown_table(spark, small_dir):
    with pytest.raises(UnknownTableError):
        find_table(read_table(spark, small_dir, "source_catalog"), "unheard of")


def test_database_repr_omits_credentials():
    # This is a dummy password.
    assert "hunter2" not in repr(
        Database("jdbc:x:y?password=hunter2", "loader", "hunter2")
    )
