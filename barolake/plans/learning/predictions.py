"""Predict measures. Models are trained on readings before ``split`` and evaluated on the rest."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from barolake.functions.clock import HOUR, time_literal
from barolake.operators.cleaning import drop_null_keys
from barolake.operators.fitting import (
    fit_ridge_regression,
    stable_mean,
    with_group_mean,
)
from barolake.operators.series import value_at_offset, with_window_columns
from barolake.scratch import store
from barolake.weather.readings import READING_KEY, read_readings
from barolake.weather.rules import PLAUSIBLE_RANGES, plausible_or_null
from barolake.weather.tables import MEASURES

TRAIN_TEST_CUTOFF = datetime(2025, 3, 5)
STANDARD_PRESSURE_MB = 1013.25

# Hourly temperature changes larger than this are treated as measurement errors.
_MAX_PLAUSIBLE_CHANGE = 6
# Inclusive upper bin edges for rainfall (mm per hour) and pressure change (mb per hour).
_RAIN_BIN_EDGES = (0, 0.1, 0.3, 0.6, 1, 2, 4)
_PRESSURE_BIN_EDGES = (-1, -0.3, 0.3)


def forecast_next_hour_temperature(
    spark: SparkSession, tables_dir: str, split: datetime = TRAIN_TEST_CUTOFF
) -> DataFrame:
    """Forecast temperature one hour ahead from the time of day and the previous three hours."""
    lagged_df = _read_with_lag_features(spark, tables_dir, {"temp_c": 3})
    actual = F.col("temp_c")
    previous = F.col("temp_c_1")
    deltas = [previous - F.col("temp_c_2"), F.col("temp_c_2") - F.col("temp_c_3")]
    trends = [F.when(F.abs(delta) <= _MAX_PLAUSIBLE_CHANGE, delta) for delta in deltas]
    # A large change after a stable hour is likely a spike that reverts in the next hour.
    spike = F.when(trends[0].isNull() & trends[1].isNotNull(), deltas[0])
    predicted_delta = fit_ridge_regression(
        lagged_df.filter(_is_before(split)),
        [*_time_of_day_features(), *trends, spike],
        actual - previous,
    )
    return lagged_df.filter(~_is_before(split)).select(
        *READING_KEY,
        previous.alias("previous_temp_c"),
        actual.alias("actual_temp_c"),
        (previous + predicted_delta).alias("predicted_temp_c"),
    )


def predict_next_hour_rain(
    spark: SparkSession, tables_dir: str, split: datetime = TRAIN_TEST_CUTOFF
) -> DataFrame:
    """Estimate rain probability from how often it rained after similar hours before ``split``."""
    lagged_df = _read_with_lag_features(
        spark, tables_dir, {"precip_mm": 2, "pressure_mb": 2}
    )
    previous_precip = F.col("precip_mm_1")
    features = {
        "intensity": _bucketize(previous_precip, _RAIN_BIN_EDGES),
        "trend": F.signum(previous_precip - F.col("precip_mm_2")),
        "pressure": _bucketize(
            F.col("pressure_mb_1") - F.col("pressure_mb_2"), _PRESSURE_BIN_EDGES
        ),
    }
    rained = F.col("precip_mm") > 0
    train_label = F.when(_is_before(split), rained.cast("int"))
    predictions_df = with_group_mean(
        lagged_df.withColumns(features),
        list(features),
        train_label,
        "rain_probability",
        prior=_mean_or_default(lagged_df, train_label, 0.5),
    )
    return predictions_df.filter(~_is_before(split)).select(
        *READING_KEY,
        (previous_precip > 0).alias("rained_before"),
        rained.alias("rained"),
        "rain_probability",
    )


def impute_humidity(
    spark: SparkSession, tables_dir: str, split: datetime = TRAIN_TEST_CUTOFF
) -> DataFrame:
    """Predict each reading's humidity from its other columns and impute the missing values."""
    readings_df = read_readings(spark, tables_dir, *MEASURES, "condition_text")
    readings_df = store(
        readings_df.withColumns({name: plausible_or_null(name) for name in MEASURES})
    ).rows
    humidity = F.col("humidity")
    train_label = F.when(_is_before(split), humidity)
    min_humidity, max_humidity = PLAUSIBLE_RANGES["humidity"]
    baseline = _mean_or_default(
        readings_df, train_label, (min_humidity + max_humidity) / 2
    )
    for key in ("location_name", "condition_text"):
        readings_df = with_group_mean(
            readings_df, [key], train_label - baseline, f"{key}_effect", prior=0.0
        )

    features = [
        *_time_of_day_features(),
        F.col("location_name_effect"),
        F.col("condition_text_effect"),
        F.col("temp_c"),
        F.col("temp_c").isNull(),
        F.col("pressure_mb") - STANDARD_PRESSURE_MB,
        F.log1p("precip_mm"),
    ]
    raw_prediction = baseline + fit_ridge_regression(
        readings_df.filter(train_label.isNotNull()), features, train_label - baseline
    )
    prediction = F.least(
        F.greatest(raw_prediction, F.lit(min_humidity)), F.lit(max_humidity)
    )
    row_role = (
        F.when(humidity.isNull(), "missing")
        .when(_is_before(split), "train")
        .otherwise("test")
    )
    return readings_df.select(
        *READING_KEY,
        row_role.alias("row_role"),
        humidity,
        prediction.alias("predicted_humidity"),
        F.coalesce(humidity, prediction).alias("filled_humidity"),
    )


def _read_with_lag_features(
    spark: SparkSession, tables_dir: str, max_lags: dict[str, int]
) -> DataFrame:
    """Return materialized readings with lag columns named ``<measure>_<lag in hours>``.

    Rows are dropped if the first measure or its one-hour lag is null.
    """
    readings_df = read_readings(spark, tables_dir, *max_lags)

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            f"{name}_{lag}": value_at_offset(F.col(name), window, -lag * HOUR)
            for name, max_lag in max_lags.items()
            for lag in range(1, max_lag + 1)
        }

    lagged_df = with_window_columns(
        readings_df.withColumns({name: plausible_or_null(name) for name in max_lags}),
        ["location_name"],
        "hour_time",
        build_lag_columns,
        back=max(max_lags.values()) * HOUR,
    )
    target = next(iter(max_lags))
    return store(drop_null_keys(lagged_df, [target, f"{target}_1"])).rows


def _is_before(split: datetime) -> Column:
    return F.col("hour_time") < time_literal(split)


def _time_of_day_features() -> list[Column]:
    angle = F.hour("hour_time") * (2 * math.pi / 24)
    return [
        trig_fn(angle * harmonic) for harmonic in (1, 2) for trig_fn in (F.sin, F.cos)
    ]


def _bucketize(value: Column, bin_edges: tuple[float, ...]) -> Column:
    return sum((value > edge).cast("int") for edge in bin_edges)


def _mean_or_default(df: DataFrame, value: Column, default: float) -> float:
    return df.agg(F.coalesce(stable_mean(value), F.lit(default))).first()[0]
