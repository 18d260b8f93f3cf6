"""Test spatial grid searches and connected components against brute-force references."""

import math
from random import Random
from typing import NamedTuple

import pytest
from pyspark.sql import functions as F

from barolake.functions.clock import HOUR, duration_to_micros
from barolake.functions.sphere import EARTH_RADIUS_M, to_cartesian
from barolake.operators.components import with_component
from barolake.operators.nearby import (
    SearchRange,
    cluster_within_range,
    find_nearest_neighbours,
    join_within_range,
)
from barolake.scratch import store
from tests.comparison import assert_same_rows


class Point(NamedTuple):
    id: int
    lat: float
    lon: float
    t: int


def generate_points() -> list[Point]:
    """Generate dense and sparse antimeridian clusters, co-located points and points at both poles."""
    rng = Random(5)
    areas = [
        (0, 180, 0.03, 500),
        (0, 180, 0.4, 100),
        (0.01, 179.99, 0, 80),
        (40, 3, 0.00002, 20),
    ]
    positions = [
        (
            lat + rng.uniform(-jitter, jitter),
            (lon + rng.uniform(-jitter, jitter) + 180) % 360 - 180,
        )
        for lat, lon, jitter, count in areas
        for _ in range(count)
    ]
    positions += [
        (sign * rng.uniform(89.9, 90), rng.uniform(-180, 180)) for sign in [1, -1] * 15
    ]
    hours = [0] * 6 + [0.5, 1, 2.25]
    return [
        Point(n, *position, duration_to_micros(HOUR * rng.choice(hours)))
        for n, position in enumerate(positions)
    ]


POINTS = generate_points()


def haversine_metres(a: Point, b: Point) -> int:
    lat_a, lat_b, delta_lon = map(math.radians, (a.lat, b.lat, a.lon - b.lon))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin(delta_lon / 2) ** 2
    haversine = math.sin((lat_a - lat_b) / 2) ** 2 + lon_term
    return round(2 * EARTH_RADIUS_M * math.asin(min(1, math.sqrt(haversine))))


def reference_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@pytest.fixture(scope="module")
def points(spark):
    df = spark.createDataFrame(POINTS, "id long, lat double, lon double, t long")
    return store(df.withColumns(to_cartesian(F.col("lat"), F.col("lon")))).rows


def test_range_join_partial_aggregates_sum_to_exact_neighbourhood_totals(
    points, either_join
):
    weighted_df = points.withColumns({"n": F.lit(1), "ids": F.col("id")})
    partials_df = join_within_range(
        weighted_df, SearchRange(5000), {"n": F.sum, "ids": F.sum}
    )
    totals = (
        partials_df.groupBy("id")
        .agg(F.sum("near_n"), F.sum("near_ids"), F.count("*"))
        .collect()
    )
    neighbours = {
        a.id: [b.id for b in POINTS if a.t == b.t and haversine_metres(a, b) <= 5000]
        for a in POINTS
    }
    assert_same_rows(
        [row[:3] for row in totals],
        [(n, len(ids), sum(ids)) for n, ids in neighbours.items()],
    )
    assert sum(row[3] for row in totals) < sum(map(len, neighbours.values())) / 2


def test_range_join_matches_sparse_points_across_blocks_and_hours(spark, either_join):
    rng = Random(7)
    sparse_points = [
        Point(
            n,
            rng.uniform(-1, 1),
            rng.uniform(-1, 1),
            duration_to_micros(HOUR * rng.choice([0, 0.5, 1])),
        )
        for n in range(600)
    ]
    df = spark.createDataFrame(sparse_points, "id long, lat double, lon double, t long")
    cartesian_df = df.withColumns(to_cartesian(F.col("lat"), F.col("lon")))
    pairs_df = join_within_range(
        cartesian_df, SearchRange(5000, ahead=HOUR), {"id": F.min}
    )
    expected = [
        (a.id, b.id)
        for a in sparse_points
        for b in sparse_points
        if a.t <= b.t and haversine_metres(a, b) <= 5000
    ]
    assert_same_rows(pairs_df.select("id", "near_id"), expected)


@pytest.mark.parametrize("distance_m", [250, 5000])
def test_clusters_match_brute_force_connected_components(points, distance_m):
    edges = [
        (a.id, b.id)
        for a in POINTS
        for b in POINTS[: a.id]
        if abs(a.t - b.t) <= duration_to_micros(HOUR)
        and haversine_metres(a, b) <= distance_m
    ]
    clustered_df = cluster_within_range(
        points, "id", SearchRange(distance_m, ahead=HOUR)
    )
    expected = reference_connected_components(range(len(POINTS)), edges)
    assert_same_rows(clustered_df.select("id", "component"), expected.items())


def test_nearest_neighbours_break_ties_by_id_at_any_density(points, either_join):
    expected = []
    for a in POINTS:
        nearest = sorted((haversine_metres(a, b), b.id) for b in POINTS if b is not a)[
            :3
        ]
        expected += [
            (a.id, rank, b, distance)
            for rank, (distance, b) in enumerate(nearest, 1)
            if distance <= 9000
        ]
    assert_same_rows(find_nearest_neighbours(points, "id", 3, 9000), expected)


def test_connected_components_handle_long_chains_and_hubs(spark, either_join):
    shuffled = Random(1).sample(range(60), 60)
    edges = [
        *zip(shuffled, shuffled[1:]),
        *((n, n + 1) for n in range(100, 200)),
        *((299, n) for n in range(250, 300)),
    ]
    edges_df = spark.createDataFrame(edges, "a long, b long")
    labelled_df = with_component(spark.range(310), "id", edges_df)
    assert_same_rows(
        labelled_df, reference_connected_components(range(310), edges).items()
    )
