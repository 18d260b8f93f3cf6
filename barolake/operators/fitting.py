"""Small models that are fitted on the cluster and applied as column expressions."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barolake.operators.joins import lookup_join
from barolake.scratch import store

# Floating-point sums vary slightly with task completion order. Summing as decimals and rounding
# the coefficients keeps predictions deterministic.
_EXACT_DECIMAL_TYPE = "decimal(18, 12)"
_COEFFICIENT_DIGITS = 6

_RIDGE = 1e-3
_K_MEANS_ITERATIONS = 300
_K_MEANS_SEEDS = range(1, 11)


def stable_mean(value: Column) -> Column:
    """Return a deterministic mean at 12 decimal places. Values must be below one million."""
    return F.avg(value.cast(_EXACT_DECIMAL_TYPE)).cast("double")


def fit_ridge_regression(
    df: DataFrame, features: Sequence[Column], target: Column
) -> Column:
    """Fit a ridge regression in one pass and return its prediction as a column expression.

    Null features are treated as 0. If ``df`` is empty, the prediction is 0.
    """
    inputs = [F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features]
    training_df = df.select(
        array_to_vector(F.array(*inputs)).alias("features"),
        target.cast("double").alias("label"),
    )
    min_label, max_label = training_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return F.lit(min_label or 0.0)
    model = LinearRegression(solver="normal", regParam=_RIDGE).fit(training_df)
    intercept, *weights = (
        round(float(value), _COEFFICIENT_DIGITS)
        for value in (model.intercept, *model.coefficients)
    )
    return sum(
        (value * weight for value, weight in zip(inputs, weights)), F.lit(intercept)
    )


def with_group_mean(
    df: DataFrame,
    keys: Sequence[str],
    target: Column,
    output_column: str,
    prior: float,
    prior_weight: int = 5,
) -> DataFrame:
    """Add the smoothed mean of the non-null ``target`` values in each row's group.

    ``prior`` counts as ``prior_weight`` extra observations, which shrinks small groups toward it.
    """
    n_values = F.count(target)
    mean = (stable_mean(target) * n_values + prior * prior_weight) / (
        n_values + prior_weight
    )
    group_means = store(df.groupBy(*keys).agg(mean.alias(output_column)))
    return lookup_join(df, group_means, keys, nulls_match=True).fillna(
        prior, [output_column]
    )


def with_cluster(df: DataFrame, features: Sequence[str], n_clusters: int) -> DataFrame:
    """Add ``cluster_no`` by running k-means on the features, scaled to unit variance.

    No cluster is empty; with fewer distinct points than clusters, each point gets its own.
    ``df`` is scanned more than once.
    """
    stddevs = df.agg(
        *(F.when(F.min(name) < F.max(name), F.stddev_pop(name)) for name in features)
    ).first()
    scaled_features = [
        F.col(name) / stddev for name, stddev in zip(features, stddevs) if stddev
    ]
    if not scaled_features:
        return df.withColumn("cluster_no", F.lit(0))
    vector = array_to_vector(F.array(*scaled_features))
    points_df = store(df.groupBy(*features).count().withColumn("features", vector)).rows
    n_clusters = min(n_clusters, points_df.count())

    k_means = KMeans(
        k=n_clusters,
        weightCol="count",
        predictionCol="cluster_no",
        maxIter=_K_MEANS_ITERATIONS,
    )
    for seed in _K_MEANS_SEEDS:
        model = k_means.setSeed(seed).fit(points_df)
        has_converged = model.summary.numIter < _K_MEANS_ITERATIONS
        if (
            has_converged
            and sum(size > 0 for size in model.summary.clusterSizes) == n_clusters
        ):
            return model.transform(df.withColumn("features", vector)).drop("features")
    raise RuntimeError(
        "with every seed, k-means left a cluster empty or did not converge"
    )
