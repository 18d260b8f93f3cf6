"""Test sketches against exact counts and evaluate models on held-out days."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from barolake.plans.learning import predictions
from barolake.plans.learning.climates import cluster_location_climates
from barolake.plans.learning.predictions import TRAIN_TEST_CUTOFF
from barolake.plans.quality import sketches
from barolake.weather.tables import MEASURES
from tests.builders import at, write_tables

MODELS = [
    predictions.forecast_next_hour_temperature,
    predictions.predict_next_hour_rain,
    predictions.impute_humidity,
]
READING_KEY = ["location_name", "hour_time"]


def table(tables_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{tables_dir}/{name}.parquet")


def result(job, spark, tables_dir) -> pd.DataFrame:
    return job(spark, tables_dir).toArrow().to_pandas()


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_location_coverage_is_within_tolerance(spark, tables_dir):
    df = table(tables_dir, "bronze_history").dropna(
        subset=["location_name", "update_date"]
    )
    daily_coverage = sketches.approx_location_coverage(spark, tables_dir).collect()
    assert {row.update_date: row.n_rows for row in daily_coverage} == dict(
        df.update_date.value_counts()
    )
    for row in daily_coverage:
        for estimate, lookback_days in (
            (row.n_locations_day, 0),
            (row.n_locations_week, 6),
        ):
            in_window = df.update_date.between(
                row.update_date - timedelta(lookback_days), row.update_date
            )
            assert estimate == pytest.approx(
                df[in_window].location_name.nunique(), rel=0.03
            )


def test_approx_quantiles_are_within_rank_error(spark, tables_dir):
    melted_df = table(tables_dir, "bronze_history").melt("update_date", MEASURES)
    groups = (
        melted_df[np.isfinite(melted_df.value)]
        .groupby(["update_date", "variable"])
        .value
    )
    profiles = sketches.approx_measure_quantiles(spark, tables_dir).collect()
    assert len(profiles) == groups.ngroups
    for row in profiles:
        values = np.sort(groups.get_group((row.update_date, row.measure_name)))
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for quantile, estimate in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
            ranks = np.flatnonzero(values == estimate) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.001 * len(values) + 1
            )


def test_reports_frequent_locations_and_excludes_rare_ones(spark, tables_dir):
    result_df = result(sketches.approx_frequent_locations, spark, tables_dir)
    for name in ("bronze_history", "bronze_current", "source_observations"):
        counts = table(tables_dir, name).location_name.value_counts()
        frequent_df = result_df[result_df.table_name == name].set_index("location_name")
        frequencies = counts / counts.sum()
        assert set(frequencies.index[frequencies >= 0.01]) <= set(frequent_df.index)
        assert (frequencies[frequent_df.index] >= 0.005).all()
        assert (frequent_df.n_rows == counts.sum()).all()
        assert (
            (frequent_df.est_rows - counts[frequent_df.index]).abs()
            <= 0.005 * counts.sum()
        ).all()


def test_temperature_forecast_beats_persistence_baseline(spark, medium_dir):
    df = result(predictions.forecast_next_hour_temperature, spark, medium_dir)
    mae = (df.predicted_temp_c - df.actual_temp_c).abs().mean(skipna=False)
    assert len(df) > 2000 and df.hour_time.min() == TRAIN_TEST_CUTOFF
    assert mae < 0.8 * (df.previous_temp_c - df.actual_temp_c).abs().mean()


def test_rain_probability_beats_constant_baseline(spark, medium_dir):
    df = result(predictions.predict_next_hour_rain, spark, medium_dir)
    assert len(df) > 2000 and df.rain_probability.between(0, 1).all()
    assert ((df.rain_probability - df.rained) ** 2).mean() < 0.7 * df.rained.var()


def test_imputed_humidity_beats_training_mean_baseline(spark, medium_dir):
    df = result(predictions.impute_humidity, spark, medium_dir)
    train_df, test_df = (df[df.row_role == split] for split in ("train", "test"))
    assert df.predicted_humidity.between(0, 100).all()
    assert df.filled_humidity.equals(df.humidity.fillna(df.predicted_humidity))
    mae = (test_df.predicted_humidity - test_df.humidity).abs().mean()
    assert mae < 0.6 * (train_df.humidity.mean() - test_df.humidity).abs().mean()


@pytest.mark.parametrize(
    ("job", "prediction", "hidden"),
    [
        (MODELS[0], "predicted_temp_c", MEASURES),
        (MODELS[1], "rain_probability", MEASURES),
        (MODELS[2], "predicted_humidity", ["humidity"]),
    ],
)
def test_predictions_have_no_target_leakage(
    spark, small_dir, tmp_path, job, prediction, hidden
):
    target_time = TRAIN_TEST_CUTOFF + timedelta(hours=5)
    perturbed_rows = [
        (
            row | dict.fromkeys(hidden, 33.0)
            if (row["hour_time"] or TRAIN_TEST_CUTOFF) >= target_time
            else row
        )
        for row in pq.read_table(f"{small_dir}/bronze_history.parquet").to_pylist()
    ]
    original_df = result(job, spark, small_dir)
    perturbed_df = result(
        job, spark, write_tables(tmp_path, bronze_history=perturbed_rows[::-1])
    )
    joined_df = original_df[original_df.hour_time == target_time].merge(
        perturbed_df, on=READING_KEY
    )
    assert len(joined_df) > 0
    assert (
        joined_df[f"{prediction}_x"].tolist() == joined_df[f"{prediction}_y"].tolist()
    )


@pytest.mark.parametrize("job", MODELS)
def test_models_predict_even_without_training_rows(spark, awkward_dir, job):
    df = result(job, spark, awkward_dir)
    assert len(df) > 0 and not df.duplicated(READING_KEY).any()
    assert np.isfinite(df.iloc[:, -1]).all()


@pytest.mark.parametrize(
    "job",
    [
        *MODELS,
        cluster_location_climates,
        sketches.approx_location_coverage,
        sketches.approx_measure_quantiles,
        sketches.approx_frequent_locations,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_locations_are_assigned_to_nearest_centroid(spark, medium_dir):
    df = result(cluster_location_climates, spark, medium_dir)
    features = df[["mean_temp_c", "mean_humidity", "wet_share"]]
    scaled = features / features.std()
    centroids = scaled.groupby(df.cluster_no).mean()
    distances = np.linalg.norm(
        scaled.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == list(range(5))
    assert (distances.argmin(axis=1) == df.cluster_no).all()


@pytest.mark.parametrize(
    "temperatures", [[0.1, 0.1], [0.1, 0.1, 0.3, 0.3, 0.3, 0.3, 9.0]]
)
def test_one_cluster_per_distinct_climate_when_fewer_than_k(
    spark, tmp_path, temperatures
):
    readings = [
        {
            "landing_id": 100 * n + hour,
            "location_name": f"place {n}",
            "hour_time": at(hour),
            **{"temp_c": temp_c, "humidity": 50.0, "precip_mm": 0.0},
        }
        for n, temp_c in enumerate([50.0, *temperatures])
        for hour in range(23 + n)
    ]
    df = result(
        cluster_location_climates,
        spark,
        write_tables(tmp_path, bronze_history=readings),
    )
    assert sorted(df.mean_temp_c) == temperatures
    assert sorted(df.groupby("mean_temp_c").cluster_no.mean()) == [
        *range(len(set(temperatures)))
    ]
