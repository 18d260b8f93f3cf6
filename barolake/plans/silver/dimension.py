"""The SCD Type 2 location dimension, with one version per period of unchanged attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barolake.functions.sphere import is_valid_coordinate
from barolake.operators.cleaning import drop_null_keys
from barolake.operators.latest import latest_per_key
from barolake.operators.series import number_streaks
from barolake.scratch import staged
from barolake.weather.rules import PLACE_KEY
from barolake.weather.tables import read_table
from barolake.weather.workspace import Workspace


def location_versions(
    spark: SparkSession, tables_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Write each version of a location's region, country and position with its validity period."""
    bronze_df = read_table(spark, tables_dir, "bronze_current")
    attributes = F.struct(
        F.col("location_region").alias("region_name"),
        F.col("location_country").alias("country_name"),
        F.col("location_lat").alias("latitude"),
        F.col("location_lon").alias("longitude"),
    )
    dedup_key = ["location_name", "current_last_updated"]
    snapshots_df = (
        drop_null_keys(bronze_df, [*PLACE_KEY, "current_last_updated"])
        .filter(is_valid_coordinate(F.col("location_lat"), F.col("location_lon")))
        .select(*dedup_key, "landing_id", attributes.alias("attributes"))
    )
    streaks_df = number_streaks(
        latest_per_key(snapshots_df, dedup_key, ["landing_id"]).drop("landing_id"),
        ["location_name"],
        "current_last_updated",
        continues=lambda before, row: before.attributes == row.attributes,
    )
    periods_df = streaks_df.groupBy(
        "location_name",
        F.col("streak_no").cast("int").alias("version_no"),
        "attributes",
    ).agg(
        F.min("current_last_updated").alias("valid_from"),
        F.count("*").alias("n_snapshots"),
    )

    with staged(periods_df) as versions_df:
        valid_to_df = versions_df.select(
            "location_name",
            (F.col("version_no") - 1).alias("version_no"),
            F.col("valid_from").alias("valid_to"),
        )
        dimension_df = versions_df.join(
            valid_to_df, ["location_name", "version_no"], "left"
        ).select(
            "location_name",
            "version_no",
            "attributes.*",
            "valid_from",
            "valid_to",
            "n_snapshots",
        )
        work = work or Workspace.fresh(spark)
        dimension_table = work.bucketed_table(
            "silver/location_versions", dict(dimension_df.dtypes)
        )
        dimension_table.replace_partitions(dimension_df)
    return dimension_table.read()
