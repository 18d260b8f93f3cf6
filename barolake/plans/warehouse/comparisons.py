"""Query the warehouse and compare it with the data lake.

If no workspace is provided, the input tables are read in place of the warehouse.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barolake.functions.clock import to_date
from barolake.functions.numbers import nan_to_null
from barolake.operators.cleaning import clean, conform, drop_null_keys
from barolake.operators.joins import lookup_join, union_by_name
from barolake.operators.latest import latest_per_key
from barolake.scratch import store
from barolake.weather.layers import latest_clean, open_warehouse
from barolake.weather.rules import (
    CURRENT,
    HISTORY,
    DEFAULT_DATE,
    DEFAULT_NUMBER,
    WAREHOUSE_HISTORY,
    plausible_or_null,
)
from barolake.weather.tables import MEASURES, read_table
from barolake.weather.workspace import BRONZE_HOUR_PARTITIONS, Workspace


def latest_weather_board(
    spark: SparkSession, tables_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Join each location's latest conditions and latest reading from the warehouse."""
    current_df = _read_warehouse_table(
        spark, tables_dir, work, "warehouse_current"
    ).drop("latitude", "longitude")
    history_df = _read_warehouse_table(spark, tables_dir, work, "warehouse_history")
    conditions_df = _latest_per_location(
        current_df, *CURRENT.recency
    ).withColumnRenamed("id", "current_id")
    readings_df = _latest_per_location(history_df, *HISTORY.recency).withColumnRenamed(
        "id", "history_id"
    )
    return conditions_df.join(readings_df, "location_name", "full")


def silver_current_changes(
    spark: SparkSession, tables_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Diff a new load against the warehouse and return the added, changed and absent locations."""
    compare_cols = [name for name in CURRENT.schema if name not in CURRENT.identity]
    state = F.struct("local_time", *compare_cols)
    existing_df = _latest_per_location(
        _read_warehouse_table(spark, tables_dir, work, "warehouse_current")
    )
    incoming_df = latest_clean(read_table(spark, tables_dir, "bronze_current"), CURRENT)
    joined_df = existing_df.select("location_name", state.alias("old")).join(
        incoming_df.select("location_name", state.alias("new")), "location_name", "full"
    )
    old, new = F.col("old"), F.col("new")
    changed_cols = F.concat_ws(
        ",", *(F.when(~old[c].eqNullSafe(new[c]), c) for c in compare_cols)
    )
    added_or_absent = F.when(old.isNull(), "added").when(new.isNull(), "absent")
    change_kind = added_or_absent.when(changed_cols != "", "changed")
    return joined_df.filter(change_kind.isNotNull()).select(
        "location_name",
        change_kind.alias("change_kind"),
        F.when(change_kind == "changed", changed_cols).alias("changed_columns"),
        old.local_time.alias("old_time"),
        new.local_time.alias("new_time"),
    )


def reconcile_warehouse(
    spark: SparkSession, tables_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Count matching, mismatched, lake-only and warehouse-only hours per location and day.

    Both sources are unioned and aggregated together, which takes one shuffle and avoids a join.
    """
    lake_df = read_table(spark, tables_dir, "bronze_history")
    warehouse_df = _read_warehouse_table(
        spark, tables_dir, work, "warehouse_history"
    ).withColumns(
        {"update_date": to_date(F.col("obs_date")), "update_hour": F.col("obs_hour")}
    )
    combined_df = drop_null_keys(
        union_by_name([lake_df, warehouse_df]), BRONZE_HOUR_PARTITIONS
    )
    cleaned_df = clean(
        combined_df, HISTORY.retyped({"obs_hour": "int"}), keep=["landing_id", "id"]
    )
    lake_values, warehouse_values = (
        F.array(*(F.max_by(measure, id_col) for measure in MEASURES))
        for id_col in ("landing_id", "id")
    )
    hourly_df = (
        cleaned_df.filter(F.col("obs_date") != DEFAULT_DATE)
        .groupBy(*HISTORY.identity)
        .agg(
            F.when(F.count("id") == 0, "lake_only")
            .when(F.count("landing_id") == 0, "warehouse_only")
            .when(lake_values == warehouse_values, "equal")
            .otherwise("different")
            .alias("state"),
            F.greatest(F.count("id") - 1, F.lit(0)).alias("n_surplus"),
        )
    )
    states = ("equal", "different", "lake_only", "warehouse_only")
    return hourly_df.groupBy("location_name", "obs_date").agg(
        *(F.count_if(F.col("state") == state).alias(f"n_{state}") for state in states),
        F.sum("n_surplus").alias("n_surplus"),
    )


def resolve_warehouse_defaults(
    spark: SparkSession, tables_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Look up a plausible lake value for each warehouse measure that is missing or -1.

    The sentinel -1 is also a valid temperature. The verdict is ``measured`` if the lake value is
    also -1, ``recoverable`` if it is any other value, and ``missing`` if there is none.
    """
    hour_key = WAREHOUSE_HISTORY.identity
    default_checks = [
        F.when(
            F.coalesce(nan_to_null(F.col(name)), F.lit(DEFAULT_NUMBER))
            == DEFAULT_NUMBER,
            name,
        )
        for name in MEASURES
    ]
    suspect_df = (
        _read_warehouse_table(spark, tables_dir, work, "warehouse_history")
        .filter(F.coalesce(*default_checks).isNotNull())
        .select(
            "id",
            *hour_key,
            F.array_compact(F.array(*default_checks)).alias("measure_names"),
        )
    )
    bronze_df = read_table(spark, tables_dir, "bronze_history")
    lake_df = conform(bronze_df, WAREHOUSE_HISTORY, keep=["landing_id"])
    versions_df = lookup_join(
        lake_df, store(suspect_df.select(*hour_key).distinct()), hour_key, "left_semi"
    )
    joined_df = lookup_join(
        suspect_df,
        store(latest_per_key(versions_df, hour_key, ["landing_id"])),
        hour_key,
    )
    lake_value = F.coalesce(
        *(F.when(F.col("measure_name") == m, plausible_or_null(m)) for m in MEASURES)
    )
    verdict = F.when(lake_value.isNull(), "missing").when(
        lake_value == DEFAULT_NUMBER, "measured"
    )
    return joined_df.withColumn("measure_name", F.explode("measure_names")).select(
        "id",
        *hour_key,
        "measure_name",
        lake_value.alias("lake_value"),
        verdict.otherwise("recoverable").alias("verdict"),
    )


def _read_warehouse_table(
    spark: SparkSession, tables_dir: str, work: Workspace | None, table_name: str
) -> DataFrame:
    if work is None:
        return read_table(spark, tables_dir, table_name)
    return open_warehouse(work, tables_dir, table_name).read()


def _latest_per_location(df: DataFrame, *time_cols: str) -> DataFrame:
    valid_df = drop_null_keys(df, ["location_name"])
    return latest_per_key(valid_df, ["location_name"], [*time_cols, "id"])
