"""Daily weather aggregates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barolake.functions.clock import to_date
from barolake.operators.latest import top_n_per_key
from barolake.weather.readings import read_readings
from barolake.weather.rules import is_plausible, is_wet, plausible_or_null
from barolake.weather.workspace import Workspace


def daily_weather_summary(
    spark: SparkSession, tables_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Write daily temperature, rainfall, humidity and the most frequent condition per location."""
    readings_df = read_readings(
        spark, tables_dir, "temp_c", "precip_mm", "humidity", "condition_text"
    )
    daily_df = readings_df.groupBy("location_name", _obs_date()).agg(
        F.count("*").alias("n_readings"),
        F.min(plausible_or_null("temp_c")).alias("min_temp_c"),
        F.max(plausible_or_null("temp_c")).alias("max_temp_c"),
        F.avg(plausible_or_null("temp_c")).alias("mean_temp_c"),
        F.sum(plausible_or_null("precip_mm")).alias("total_precip_mm"),
        F.avg(plausible_or_null("humidity")).alias("mean_humidity"),
        F.mode("condition_text", deterministic=True).alias("main_condition"),
    )
    work = work or Workspace.fresh(spark)
    summary_table = work.table(
        "reports/daily_weather", dict(daily_df.dtypes), ["obs_date"]
    )
    summary_table.replace_partitions(daily_df)
    return summary_table.read()


def region_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate daily temperature and rain by region, with country subtotals and overall totals."""
    readings_df = read_readings(
        spark, tables_dir, "location_country", "location_region", "temp_c", "precip_mm"
    )
    # The rollup triples its input, so pre-aggregate to one row per location and day.
    daily_df = readings_df.groupBy(
        _obs_date(),
        F.col("location_country").alias("country_name"),
        F.col("location_region").alias("region_name"),
        "location_name",
    ).agg(
        F.count("*").alias("n_readings"),
        F.count_if(is_wet()).alias("n_wet"),
        F.min(plausible_or_null("temp_c")).alias("min_temp_c"),
        F.max(plausible_or_null("temp_c")).alias("max_temp_c"),
        F.sum(plausible_or_null("temp_c")).alias("sum_temp_c"),
        F.count(plausible_or_null("temp_c")).alias("n_temps"),
    )
    keys = ["obs_date", "country_name", "region_name"]
    group_level = (
        F.when(F.grouping("country_name") == 1, "all")
        .when(F.grouping("region_name") == 1, "country")
        .otherwise("region")
    )
    metrics = {
        "n_readings": F.sum("n_readings"),
        "n_locations": F.count_distinct("location_name"),
        "n_wet": F.sum("n_wet"),
        "min_temp_c": F.min("min_temp_c"),
        "max_temp_c": F.max("max_temp_c"),
        "mean_temp_c": F.try_divide(F.sum("sum_temp_c"), F.sum("n_temps")),
    }
    return (
        daily_df.groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            group_level.alias("group_level"),
            *(expr.alias(name) for name, expr in metrics.items())
        )
        .select("obs_date", "group_level", "country_name", "region_name", *metrics)
    )


def hottest_locations_by_day(
    spark: SparkSession, tables_dir: str, count: int = 10
) -> DataFrame:
    """Return the hottest locations per country and day, with the time of each peak temperature."""
    readings_df = read_readings(spark, tables_dir, "location_country", "temp_c")
    peak_time = F.min_by("hour_time", F.struct(-F.col("temp_c"), "hour_time"))
    peaks_df = (
        readings_df.filter(
            F.col("location_country").isNotNull() & is_plausible("temp_c")
        )
        .groupBy(
            "location_name",
            _obs_date(),
            F.col("location_country").alias("country_name"),
        )
        .agg(F.max("temp_c").alias("max_temp_c"), peak_time.alias("peak_time"))
    )
    group_cols = ["country_name", "obs_date"]
    ranked_df = top_n_per_key(
        peaks_df, group_cols, [F.desc("max_temp_c"), "location_name"], count
    )
    return ranked_df.select(
        *group_cols, "rank_no", "location_name", "max_temp_c", "peak_time"
    )


def _obs_date() -> Column:
    return to_date(F.col("hour_time")).alias("obs_date")
