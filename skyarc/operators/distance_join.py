"""Radius and k-nearest-neighbour joins from paths or places to points.

Each path is split into short sub-arcs, and each sub-arc is joined only to the points in the surrounding grid cells.
The grid level is chosen per row, based on the radius.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyarc.functions import sphere
from skyarc.functions.sphere import ROW_POINT, POINT_COLUMNS, POLE, Vector
from skyarc.operators import grid
from skyarc.operators.ordered import top_k_per_group, window
from skyarc.operators.relational import null_safe_join, union_by_name
from skyarc.plans.staging import lookup, stage

# Larger than the distance between any two points on Earth.
WHOLE_EARTH_M = 2.1e7

_EVERY_LEVEL = f"explode(sequence(0, {grid.FINEST_LEVEL})) AS _grid"
_CELL_SIDE = "(4D / shiftleft(1, _grid))"


class PointIndex:
    """A spatial index of points by cell at every grid level, supporting joins with any radius."""

    def __init__(self, points: DataFrame):
        points_by_level = points.selectExpr("*", _EVERY_LEVEL)
        self._cells = stage(
            points_by_level.selectExpr(
                *points.columns, f"{grid.cell(ROW_POINT, '_grid')} AS _point_cell"
            )
        )

    def near_paths(self, paths: DataFrame, radius_m: str | float) -> DataFrame:
        """Join each path to all points strictly within ``radius_m``, a number or an SQL expression over ``paths``.

        Returns the columns of both sides, with ``arc``, ``along`` and ``distance`` in place of the vectors.
        """
        return _join_pieces(
            _with_grid_level(paths, radius_m, reaches_per_side=4),
            self._cells.lookup,
            radius_m,
        )

    def near_points(self, places: DataFrame, radius_m: str | float) -> DataFrame:
        """Join each place to all points strictly within ``radius_m``, replacing the vectors with ``distance``."""
        place = Vector.at("_place_")
        renamed = places.withColumnsRenamed(dict(zip(POINT_COLUMNS, place)))
        offset = ROW_POINT.minus(place)
        places_with_level = _with_grid_level(renamed, radius_m, reaches_per_side=2)
        candidates = _join_block(
            places_with_level,
            place,
            self._cells.lookup,
            f"{offset.dot(offset)} <= _reach * _reach",
        )
        distances = candidates.selectExpr(
            *sphere.get_payload_columns(candidates),
            f"{sphere.distance(ROW_POINT, place)} AS distance",
        )
        return sphere.block_filter_pushdown(distances, "distance").filter(
            f"distance < {radius_m}"
        )


def paths_near_points(paths: DataFrame, points: DataFrame, radius_m: str) -> DataFrame:
    """Like :meth:`PointIndex.near_paths`, for a radius that is an SQL expression over ``points``."""
    points_with_level = _with_grid_level(points, radius_m, reaches_per_side=4)
    cells = lookup(
        points_with_level.selectExpr(
            *points.columns, f"{grid.cell(ROW_POINT, '_grid')} AS _point_cell"
        )
    )
    paths_by_level = paths.selectExpr("*", _EVERY_LEVEL).selectExpr(
        "*", f"{_CELL_SIDE} / 4 AS _reach"
    )
    return _join_pieces(paths_by_level, cells, radius_m)


def find_k_nearest(
    queries: DataFrame,
    search: Callable[[DataFrame, float], DataFrame],
    keys: Sequence[str],
    tie_breakers: Sequence[str],
    k: int,
    radii_m: Sequence[float],
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each query row at any distance, with ``distance_m`` and ``rank``.

    ``search(queries, radius)`` returns one row per query and neighbour within the radius, with its ``distance``.
    Queries with too few neighbours are retried with the next radius in ``radii_m``, and finally with the whole Earth.
    Neighbours are ordered by distance in rounded metres, then by ``tie_breakers``.
    """

    def find_top_k(pending: DataFrame, radius: float) -> DataFrame:
        # Exclude the boundary metre: a neighbour just outside the radius may round to the same value as one inside.
        candidates = search(pending, radius).selectExpr(
            "*", f"{sphere.round_half_even('distance')} AS distance_m"
        )
        return top_k_per_group(
            candidates.filter(f"distance_m < {math.floor(radius)}"),
            keys,
            ["distance_m", *tie_breakers],
            k,
        )

    results = []
    for radius in radii_m:
        counted = find_top_k(queries, radius).selectExpr(
            "*", f"count(1) OVER ({window(keys)}) AS _found"
        )
        results.append(stage(counted.filter(f"_found = {k}").drop("_found")).frame)
        queries = null_safe_join(
            queries, results[-1].filter("rank = 1").select(*keys), keys, "left_anti"
        )
    return union_by_name([*results, find_top_k(queries, WHOLE_EARTH_M)]).drop(
        "distance"
    )


def _angular_radius(radius_m: str | float) -> str:
    """Return SQL for an upper bound on the radius in radians."""
    return f"(coalesce(({radius_m}) * {1 / sphere.MIN_METRES_PER_RADIAN}, 0) + 1e-9)"


def _with_grid_level(
    df: DataFrame, radius_m: str | float, reaches_per_side: int
) -> DataFrame:
    """Add ``_reach``, the angular radius, and ``_grid``, the finest level whose cells are wide enough for it."""
    level = f"floor(log2(4 / ({reaches_per_side} * _reach)))"
    return (
        df.filter(f"{radius_m} > 0")
        .selectExpr("*", f"{_angular_radius(radius_m)} AS _reach")
        .selectExpr(
            "*", f"int(least(greatest({level}, 0), {grid.FINEST_LEVEL})) AS _grid"
        )
    )


def _join_block(
    df: DataFrame, centre: Vector, cells: DataFrame, condition: str
) -> DataFrame:
    """Join to the points in the 2 x 2 x 2 cell block covering everything within half a cell side of ``centre``."""
    block = df.selectExpr(
        "*", f"{grid.cell(centre, '_grid', shift=-0.5)} AS _first_cell"
    ).selectExpr(
        "*", f"explode(array({', '.join(map(str, grid.BLOCK_OFFSETS))})) AS _offset"
    )
    return block.join(
        cells, F.expr(f"_first_cell + _offset = _point_cell AND {condition}")
    )


def _join_pieces(
    paths: DataFrame, cells: DataFrame, radius_m: str | float
) -> DataFrame:
    """Join paths to points. To avoid duplicates, only the sub-arc containing the closest approach emits a pair."""
    midpoint = Vector.at("_middle_")
    # A sub-arc plus the search radius at both ends spans at most one cell side.
    sub_arcs = (
        paths.selectExpr(
            "*",
            f"coalesce(int(arc / greatest({_CELL_SIDE} - 2 * _reach, {_CELL_SIDE} / 2)), 0) + 1 AS _pieces",
        )
        .selectExpr("*", "greatest(arc / _pieces, 1e-300) AS _step")
        .selectExpr("*", "explode(sequence(0, _pieces - 1)) AS _piece")
        .selectExpr(
            "*", *sphere.point_along("(_piece + 0.5D) * _step").named("_middle_")
        )
    )
    offset = ROW_POINT.minus(midpoint)
    angular_radius = _angular_radius(radius_m)
    prefilter = f"abs({ROW_POINT.dot(POLE)}) <= {angular_radius} AND {offset.dot(offset)} <= pow({angular_radius} + _step * 0.5D, 2)"
    candidates = _join_block(sub_arcs, midpoint, cells, prefilter)
    return (
        sphere.with_closest_approach(candidates)
        .filter(
            f"distance < {radius_m} AND _piece = least(floor(along / _step), _pieces - 1)"
        )
        .select(*sphere.get_payload_columns(candidates), "arc", "along", "distance")
    )
