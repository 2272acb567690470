"""Estimate each route's maximum distance from the nearest airport."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyarc.functions import sphere
from skyarc.functions.sphere import MAX_METRES_PER_RADIAN, PATH_COLUMNS
from skyarc.operators.distance_join import PointIndex
from skyarc.operators.places import select_with_position
from skyarc.operators.relational import union_by_name, aggregate_by
from skyarc.operators.route_sets import numbered_routes
from skyarc.plans.limits import repartition_across_cores
from skyarc.plans.staging import stage
from skyarc.schemas import ROUTE

# Three splits by this factor divide half the Earth's circumference into 15 km intervals.
_SPLIT_FACTOR = 11


def estimate_diversion_gaps(
    segments: DataFrame, airports: DataFrame, tolerance_km: float = 8
) -> DataFrame:
    """Estimate each flown route's maximum distance to the nearest airport, at most ``tolerance_km`` too low.

    Uses branch and bound. The distance changes no faster than the aircraft moves, so its value at an interval's
    midpoint gives an upper bound for the whole interval. Only intervals that could still improve on the current
    maximum are split and evaluated again. The upper bound also serves as the search radius for airports.
    """
    routes = numbered_routes(segments, airports)
    airport_index = PointIndex(select_with_position(airports, []).distinct())
    needs_refinement = f"ceiling > best + {tolerance_km * 1000}"

    intervals = routes.frame.selectExpr(
        "route",
        "arc / 2 AS middle",
        "arc AS width",
        f"arc / 2 * {MAX_METRES_PER_RADIAN}D AS ceiling",
        "0D AS best",
    )
    results = []
    while True:
        samples = (
            repartition_across_cores(intervals, "route")
            .selectExpr(
                "*",
                f"explode(sequence({-(_SPLIT_FACTOR // 2)}, {_SPLIT_FACTOR // 2})) AS part",
            )
            .selectExpr(
                "route",
                "ceiling",
                "best",
                f"middle + part * width / {_SPLIT_FACTOR} AS middle",
                f"width / {_SPLIT_FACTOR} AS width",
            )
            .join(routes.lookup.select("route", *PATH_COLUMNS), "route")
            .selectExpr(
                "route",
                "middle",
                "width",
                "ceiling",
                "best",
                *sphere.point_along("middle").named(),
            )
        )
        gaps = aggregate_by(
            airport_index.near_points(samples, "ceiling + 1"),
            ["route", "middle", "width", "best"],
            gap="min(distance)",
        )
        bounds = stage(
            gaps.selectExpr(
                "route",
                "middle",
                "width",
                f"gap + width / 2 * {MAX_METRES_PER_RADIAN}D AS ceiling",
                "greatest(best, max(gap) OVER (PARTITION BY route)) AS best",
            ),
            open=f"count_if({needs_refinement})",
        )
        results.append(bounds.frame)
        if not bounds.observed["open"]:
            break
        intervals = bounds.frame.filter(needs_refinement)
    max_gaps = aggregate_by(
        union_by_name(results), ["route"], gap_km="max(best) / 1000"
    )
    return max_gaps.join(routes.lookup, "route").select(*ROUTE, "segments", "gap_km")
