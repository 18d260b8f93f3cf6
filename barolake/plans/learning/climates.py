"""Cluster locations into climate types."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barolake.operators.fitting import stable_mean, with_cluster
from barolake.scratch import store
from barolake.weather.readings import read_readings
from barolake.weather.rules import is_plausible, is_wet

MIN_CLIMATE_READINGS = 24


def cluster_location_climates(
    spark: SparkSession, tables_dir: str, n_types: int = 5
) -> DataFrame:
    """Cluster locations by mean temperature, mean humidity and fraction of wet hours."""
    features = {
        "mean_temp_c": stable_mean(F.col("temp_c")),
        "mean_humidity": stable_mean(F.col("humidity")),
        "wet_share": F.count_if(is_wet()) / F.count("*"),
    }
    features_df = (
        read_readings(spark, tables_dir, "temp_c", "humidity", "precip_mm")
        .filter(
            is_plausible("temp_c")
            & is_plausible("humidity")
            & is_plausible("precip_mm")
        )
        .groupBy("location_name")
        .agg(
            F.count("*").alias("n"),
            *(expr.alias(name) for name, expr in features.items())
        )
        .filter(F.col("n") >= MIN_CLIMATE_READINGS)
        .drop("n")
    )
    return with_cluster(store(features_df).rows, list(features), n_types)
