"""Test how compaction handles duplicate and incomplete rows."""

from barolake.plans.bronze.upkeep import compact_bronze_history
from tests.builders import at, write_tables
from tests.comparison import assert_same_rows

COLUMNS = ("landing_id", "location_name", "hour_time", "update_date", "update_hour")


def test_empties_partition_when_all_its_rows_are_superseded(spark, tmp_path, work):
    day = at(0).date()
    rows = [
        (1, "A", at(4), None, 4),
        *[(2, "A", at(4), day, 4)] * 2,
        *[(3, None, at(4), day, None)] * 2,
        (4, None, at(4), day, None),
        (5, "A", None, None, None),
    ]
    tables_dir = write_tables(
        tmp_path, bronze_history=[dict(zip(COLUMNS, row)) for row in rows]
    )
    compacted_df = compact_bronze_history(spark, tables_dir, work)
    assert_same_rows(
        compacted_df.select("landing_id", "n_merged"), [(2, 3), (3, 2), (4, 1), (5, 1)]
    )
