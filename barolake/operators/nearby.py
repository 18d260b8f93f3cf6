"""Exact spatial searches over points with the columns ``x``, ``y`` and ``z``.

All searches are equi-joins on grid cells. The grid is refined where points are dense, which avoids
pairwise comparisons within a dense cell.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barolake.functions.clock import duration_to_micros
from barolake.functions.sphere import (
    AXES,
    distance_to_chord_threshold,
    length,
    chord_to_distance_m,
)
from barolake.operators.components import with_component
from barolake.operators.joins import lookup_join, union_by_name
from barolake.operators.latest import top_n_per_key
from barolake.scratch import Stored, store

DENSE_CELL_THRESHOLD = 64

_SPACE_TIME_AXES = (*AXES, "t")
_CELL_JOIN_KEYS = ["cell"]
_CUBE_DIAGONAL = math.sqrt(3) * (1 + 1e-9)
# Large top-level cells reduce the number of cells each point has to probe.
_TOP_SUBDIVISION = 8
_SUBDIVISION = 4


@dataclass(frozen=True)
class SearchRange:
    """Search bounds around a point: within ``distance_m``, from time ``t`` to ``t + ahead``."""

    distance_m: int
    ahead: timedelta = timedelta(0)

    @property
    def chord(self) -> float:
        """The search distance as a chord length."""
        return distance_to_chord_threshold(self.distance_m)

    def cell_sizes(self, level: int) -> dict[str, float]:
        """Return the cell size per axis. From level 1 on, a cell fits within the search range."""
        side = self.chord / _CUBE_DIAGONAL
        time_span = duration_to_micros(self.ahead)
        if level == 0:
            return dict.fromkeys(AXES, side * _TOP_SUBDIVISION) | {
                "t": max(1, time_span)
            }
        n_divisions = _SUBDIVISION ** (level - 1)
        return dict.fromkeys(AXES, side / n_divisions) | {
            "t": max(1, time_span / n_divisions)
        }

    def holds(self, prefix: str) -> Column:
        """Return whether the position with the given column prefix is in range."""
        offsets = _offsets_to_corner(prefix)
        in_time_range = offsets["t"].between(0, duration_to_micros(self.ahead))
        return (length(*(offsets[axis] for axis in AXES)) < self.chord) & in_time_range

    def covers(self, min_prefix: str, max_prefix: str) -> Column:
        """Return whether the bounding box with the given column prefixes is entirely in range."""
        min_offsets = _offsets_to_corner(min_prefix)
        max_offsets = _offsets_to_corner(max_prefix)
        farthest = [F.greatest(-min_offsets[axis], max_offsets[axis]) for axis in AXES]
        in_time_range = (min_offsets["t"] >= 0) & (
            max_offsets["t"] <= duration_to_micros(self.ahead)
        )
        return in_time_range & (length(*farthest) < self.chord)

    def touches(self, min_prefix: str, max_prefix: str) -> Column:
        """Return whether the bounding box with the given column prefixes intersects the range."""
        min_offsets = _offsets_to_corner(min_prefix)
        max_offsets = _offsets_to_corner(max_prefix)
        closest = [
            F.greatest(min_offsets[axis], -max_offsets[axis], F.lit(0.0))
            for axis in AXES
        ]
        in_time_range = (max_offsets["t"] >= 0) & (
            min_offsets["t"] <= duration_to_micros(self.ahead)
        )
        return in_time_range & (length(*closest) < self.chord)


def join_within_range(
    points_df: DataFrame,
    search_range: SearchRange,
    aggregates: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Join each point to pre-aggregated groups that together contain exactly the points in range.

    ``points_df`` also needs ``t`` in microseconds, and is scanned more than once. ``aggregates``
    maps columns to aggregate functions (sum, min or max); each group's result is returned as
    ``near_<column>``. Every point is in range of itself.

    Coincident points are merged into one site. Sites in sparse cells are matched individually.
    Dense cells are subdivided: subcells entirely in range contribute their aggregates, and only
    those that cross the range boundary are searched further.
    """
    near_aggs = [
        agg(f"near_{name}").alias(f"near_{name}") for name, agg in aggregates.items()
    ]
    sites_df = (
        points_df.select(
            *(
                F.col(name).alias(f"near_{name}")
                for name in [*_SPACE_TIME_AXES, *aggregates]
            )
        )
        .groupBy(*(f"near_{axis}" for axis in _SPACE_TIME_AXES))
        .agg(*near_aggs)
    )
    spans = {axis: (search_range.chord, search_range.chord) for axis in AXES} | {
        "t": (0, duration_to_micros(search_range.ahead))
    }
    probes_df = _explode_neighbour_cells(points_df, spans, search_range.cell_sizes(0))
    site_in_range = search_range.holds("near")

    match_dfs, level = [], 0
    while True:
        indexed_sites = store(
            sites_df.withColumn(
                "cell", _cell_key(search_range.cell_sizes(level), of="near_")
            )
        )
        cell_counts_df = indexed_sites.rows.groupBy(*_CELL_JOIN_KEYS).count()
        dense_cells = store(
            cell_counts_df.filter(F.col("count") > DENSE_CELL_THRESHOLD).drop("count")
        )
        is_last_level = dense_cells.rows.isEmpty()
        sparse_sites = (
            indexed_sites
            if is_last_level
            else store(
                lookup_join(
                    indexed_sites.rows, dense_cells, _CELL_JOIN_KEYS, "left_anti"
                )
            )
        )
        # Replicating points to neighbouring cells is only cheap if the copies are not shuffled.
        if level == 0 and not sparse_sites.fits_broadcast:
            pairs_df = _join_by_block(points_df, sparse_sites, search_range)
        else:
            pairs_df = lookup_join(probes_df, sparse_sites, _CELL_JOIN_KEYS, "inner")
        match_dfs.append(pairs_df.filter(site_in_range))
        if is_last_level:
            break

        level += 1
        sites_df = lookup_join(
            indexed_sites.rows, dense_cells, _CELL_JOIN_KEYS, "left_semi"
        )
        subcell_bounds = store(
            _compute_subcell_bounds(sites_df, search_range.cell_sizes(level), near_aggs)
        )
        intersecting_df = lookup_join(
            probes_df, subcell_bounds, _CELL_JOIN_KEYS, "inner"
        ).filter(search_range.touches("low", "high"))
        match_dfs.append(intersecting_df.filter(search_range.covers("low", "high")))
        boundary_df = intersecting_df.filter(~search_range.covers("low", "high"))
        probes_df = store(
            boundary_df.select(*points_df.columns, F.col("subcell").alias("cell"))
        ).rows
        if probes_df.isEmpty():
            break
    output_columns = [*points_df.columns, *(f"near_{name}" for name in aggregates)]
    return union_by_name(df.select(*output_columns) for df in match_dfs)


def cluster_within_range(
    points_df: DataFrame, id_column: str, search_range: SearchRange
) -> DataFrame:
    """Link points within range and add ``component``, the smallest id in each connected component.

    All points in a level 1 cell are in range of each other, so the graph uses cells as nodes.
    """
    grid_columns = _grid_coordinates(search_range.cell_sizes(1))
    indexed_df = store(points_df.withColumns(grid_columns)).rows
    nodes = store(indexed_df.groupBy(*grid_columns).agg(F.min(id_column).alias("node")))
    members_df = lookup_join(indexed_df, nodes, list(grid_columns))
    sites_df = store(members_df.select(*_SPACE_TIME_AXES, "node").distinct()).rows
    edges_df = join_within_range(sites_df, search_range, {"node": F.min}).select(
        "node", "near_node"
    )
    return with_component(members_df, "node", edges_df).select(
        *points_df.columns, "component"
    )


def find_nearest_neighbours(
    points_df: DataFrame, name_column: str, k: int, max_distance_m: int
) -> DataFrame:
    """Find the ``k`` nearest neighbours within ``max_distance_m`` of each uniquely named point.

    Returns ``rank_no``, ``neighbour_name`` and ``distance_m`` in whole metres. Ties are broken by
    name.
    """
    points_df = store(points_df.select(name_column, *AXES)).rows
    # Use k + 1 because each point matches itself. Further names at a position cannot make the top k.
    n_candidates = k + 1
    candidates_df = store(
        top_n_per_key(points_df, AXES, [name_column], n_candidates).drop("rank_no")
    ).rows

    max_radius = distance_to_chord_threshold(max_distance_m)
    radius = max_radius / F.pow(2, "level")
    n_levels = max(1, math.ceil(math.log2(max_radius)))
    positions_df = store(
        _choose_search_levels(
            candidates_df, name_column, n_candidates, radius, n_levels
        )
    ).rows
    levels = [row.level for row in positions_df.select("level").distinct().collect()]

    # Pad the radius by one metre to include candidates that tie at whole-metre precision.
    padded_radius = radius + 1
    cell_sizes = dict.fromkeys(AXES, 2 * padded_radius)
    probes = store(
        _explode_neighbour_cells(
            positions_df,
            dict.fromkeys(AXES, (padded_radius, padded_radius)),
            cell_sizes,
        )
    )
    indexed_candidates_df = (
        candidates_df.toDF("neighbour_name", *(f"near_{axis}" for axis in AXES))
        .withColumn("level", F.explode(F.lit(levels).cast("array<int>")))
        .withColumn("cell", _cell_key(cell_sizes, of="near_"))
    )
    chord = length(*(F.col(f"near_{axis}") - F.col(axis) for axis in AXES))
    pairs_df = (
        lookup_join(indexed_candidates_df, probes, ["level", "cell"], "inner")
        .filter(chord < F.least(padded_radius, F.lit(max_radius)))
        .select(*AXES, "neighbour_name", chord_to_distance_m(chord).alias("distance_m"))
    )
    distance_order = ["distance_m", "neighbour_name"]
    nearest_by_position = store(
        top_n_per_key(pairs_df, AXES, distance_order, n_candidates).drop("rank_no")
    )
    joined_df = lookup_join(points_df, nearest_by_position, AXES, "inner")
    neighbours_df = joined_df.filter(F.col("neighbour_name") != F.col(name_column))
    ranked_df = top_n_per_key(neighbours_df, [name_column], distance_order, k)
    return ranked_df.select(name_column, "rank_no", "neighbour_name", "distance_m")


def _choose_search_levels(
    candidates_df: DataFrame,
    name_column: str,
    n_candidates: int,
    radius: Column,
    n_levels: int,
) -> DataFrame:
    """Find each position's finest level with ``n_candidates`` guaranteed in radius, or 0 if none.

    A level qualifies if the position's own cell, whose diagonal is the radius, contains that many.
    """
    grid_columns = _grid_coordinates(dict.fromkeys(AXES, radius / _CUBE_DIAGONAL))
    cell_keys = ["level", *grid_columns]
    levels = F.explode(F.sequence(F.lit(1), F.lit(n_levels)))
    indexed_df = candidates_df.withColumn("level", levels).withColumns(grid_columns)
    fallback_levels_df = (
        top_n_per_key(indexed_df, cell_keys, [name_column], n_candidates)
        .withColumn("n_in_cell", F.max("rank_no").over(Window.partitionBy(*cell_keys)))
        .filter(F.col("n_in_cell") < n_candidates)
        .select(*AXES, (F.col("level") - 1).alias("level"))
    )
    finest_level_df = candidates_df.select(*AXES, F.lit(n_levels).alias("level"))
    return (
        fallback_levels_df.unionByName(finest_level_df)
        .groupBy(*AXES)
        .agg(F.min("level").alias("level"))
    )


def _join_by_block(
    points_df: DataFrame, sparse_sites: Stored, search_range: SearchRange
) -> DataFrame:
    """Join each point to the sites in and around its block, a cell one level coarser than level 0.

    Each point is shuffled once, and a site is replicated only if it is near another block.
    ``sparse_sites`` excludes dense cells, so the number of sites per block is always bounded.
    """
    top_level_sizes = search_range.cell_sizes(0)
    block_sizes = top_level_sizes | {
        axis: top_level_sizes[axis] * _SUBDIVISION for axis in AXES
    }
    spans = {axis: (search_range.chord, search_range.chord) for axis in AXES} | {
        "t": (duration_to_micros(search_range.ahead), 0)
    }
    replicated_df = _explode_neighbour_cells(
        sparse_sites.rows.drop(*_CELL_JOIN_KEYS), spans, block_sizes, of="near_"
    )
    indexed_df = points_df.withColumn("cell", _cell_key(block_sizes))
    return lookup_join(
        indexed_df, replace(sparse_sites, rows=replicated_df), _CELL_JOIN_KEYS, "inner"
    )


def _grid_coordinates(
    cell_sizes: Mapping[str, Column | float], of: str = ""
) -> dict[str, Column]:
    return {
        f"grid_{axis}": F.floor(F.col(of + axis) / size)
        for axis, size in cell_sizes.items()
    }


def _cell_key(cell_sizes: Mapping[str, Column | float], of: str = "") -> Column:
    """Hash grid coordinates into one compact join key. The distance filter handles collisions."""
    return F.xxhash64(*_grid_coordinates(cell_sizes, of).values())


def _explode_neighbour_cells(
    points_df: DataFrame,
    spans: Mapping[str, tuple],
    cell_sizes: Mapping[str, Column | float],
    of: str = "",
) -> DataFrame:
    """Replicate each point for every cell overlapping its ``(below, above)`` span on each axis."""
    exploded_df = points_df
    for axis, (below, above) in spans.items():
        first, last = (
            F.floor((F.col(of + axis) + offset) / cell_sizes[axis])
            for offset in (-below, above)
        )
        exploded_df = exploded_df.withColumn(
            f"grid_{axis}", F.explode(F.sequence(first, last))
        )
    cell_key = F.xxhash64(*(f"grid_{axis}" for axis in cell_sizes))
    return exploded_df.select(*points_df.columns, cell_key.alias("cell"))


def _compute_subcell_bounds(
    sites_df: DataFrame, cell_sizes: Mapping[str, float], aggregates: list[Column]
) -> DataFrame:
    return sites_df.groupBy(
        "cell", _cell_key(cell_sizes, of="near_").alias("subcell")
    ).agg(
        *(F.min(f"near_{axis}").alias(f"low_{axis}") for axis in _SPACE_TIME_AXES),
        *(F.max(f"near_{axis}").alias(f"high_{axis}") for axis in _SPACE_TIME_AXES),
        *aggregates,
    )


def _offsets_to_corner(prefix: str) -> dict[str, Column]:
    return {axis: F.col(f"{prefix}_{axis}") - F.col(axis) for axis in _SPACE_TIME_AXES}
