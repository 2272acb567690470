"""Discover air corridors: sections of airspace shared by many different routes.

Paths are sampled away from their own airports, where all routes converge anyway. A *section* (the ``stretch`` column)
is a grid cell and a direction of travel, and it is busy if enough routes use it. Two busy sections are linked if most
routes in each also use the other, which prevents routes that merely cross from merging separate corridors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyarc.functions import sphere
from skyarc.functions.sphere import ROW_POINT, PATH_COLUMNS, POINT_COLUMNS, POLE, Vector
from skyarc.operators.components import connected_components, with_component
from skyarc.operators.ordered import window
from skyarc.operators.relational import aggregate_by
from skyarc.operators.route_sets import numbered_routes
from skyarc.plans.limits import repartition_across_cores
from skyarc.plans.staging import stage
from skyarc.schemas import ROUTE

_RADIANS_PER_KM = 1000 / sphere.EQUATORIAL_RADIUS_M
_DIRECTIONS = 6
# Number of following sections on a route to link to the current one. Values above 1 skip over clipped cell corners.
_LOOKAHEAD = 3
_MIN_SHARED_ROUTE_FRACTION = 0.5


def discover_corridors(
    segments: DataFrame,
    airports: DataFrame,
    min_routes: int = 6,
    cell_km: float = 150,
    min_length_km: float = 300,
) -> DataFrame:
    """Return one row per corridor with its endpoints, length, route and segment counts, and busiest route.

    A route counts as following a corridor if it uses at least two of its sections.
    """
    routes = numbered_routes(segments, airports)
    route_sections = stage(
        _explode_route_sections(
            routes.frame.select("route", *PATH_COLUMNS), cell_km * _RADIANS_PER_KM
        )
    ).frame
    centroid = {
        axis: f"sum({axis}) / {Vector(*(f'sum({a})' for a in POINT_COLUMNS)).length()}"
        for axis in POINT_COLUMNS
    }
    busy_sections = stage(
        aggregate_by(route_sections, ["stretch"], routes="count(1)", **centroid).filter(
            f"routes >= {min_routes}"
        )
    )
    busy_route_sections = route_sections.select("route", "stretch", "along").join(
        busy_sections.lookup.select("stretch", "routes"), "stretch"
    )
    components = connected_components(_link_adjacent_sections(busy_route_sections))

    corridor_routes = aggregate_by(
        with_component(busy_route_sections, components, "stretch"),
        ["component", "route"],
        used="count(1)",
    )
    traffic = aggregate_by(
        corridor_routes.filter("used > 1").join(routes.lookup, "route"),
        ["component"],
        routes="count(1)",
        segments="sum(segments)",
        busiest=f"min(struct(-segments AS quietness, {', '.join(ROUTE)}))",
    )
    start = Vector.at("start.")
    end = Vector.at("end.")
    corridors = (
        _find_corridor_endpoints(
            with_component(busy_sections.frame, components, "stretch")
        )
        .join(traffic.filter(f"routes >= {min_routes}"), "component")
        .selectExpr(
            "component AS corridor_id",
            f"{start.latitude()} AS start_latitude",
            f"{start.longitude()} AS start_longitude",
            f"{end.latitude()} AS end_latitude",
            f"{end.longitude()} AS end_longitude",
            f"{sphere.distance(start, end)} / 1000 AS length_km",
            "stretches",
            "routes",
            "segments",
            "busiest.airport_a AS busiest_airport_a",
            "busiest.airport_b AS busiest_airport_b",
        )
    )
    return sphere.block_filter_pushdown(corridors, "length_km").filter(
        f"length_km >= {min_length_km}"
    )


def _explode_route_sections(paths: DataFrame, cell_radians: float) -> DataFrame:
    """Return one row per route and section, with the route's entry offset (``along``) and mean position in it."""
    step = cell_radians / 3
    cell_degrees = f"degrees({cell_radians}D)"
    samples = (
        repartition_across_cores(paths.filter(f"arc > {2 * cell_radians}D"), "route")
        .selectExpr(
            "*",
            f"explode(sequence(0, int((arc - {2 * cell_radians}D) / {step}D))) AS sample",
        )
        .selectExpr("*", f"{cell_radians}D + sample * {step}D AS along")
        .selectExpr("route", "along", *POLE, *sphere.point_along("along").named())
        .selectExpr(
            "*", f"floor(({ROW_POINT.latitude()} + 90) / {cell_degrees}) AS band"
        )
    )
    # Latitude bands have fewer cells towards the poles, so that all cells are about the same size.
    grid_column = f"floor(({ROW_POINT.longitude()} + 180) * abs(sin((band + 0.5D) * {cell_radians}D)) / {cell_degrees})"
    bearing = f"atan2(pole_z, {POLE.cross(ROW_POINT).z})"
    direction = f"pmod(bigint(rint({bearing} / pi() * {_DIRECTIONS})), {_DIRECTIONS})"
    section_key = (
        f"shiftleft(band, 32) + shiftleft({grid_column}, 8) + {direction} AS stretch"
    )
    return aggregate_by(
        samples,
        ["route", section_key],
        along="min(along)",
        **{axis: f"avg({axis})" for axis in POINT_COLUMNS},
    )


def _link_adjacent_sections(route_sections: DataFrame) -> DataFrame:
    """Return edges between sections that occur close together on most of the routes through each."""
    route_window = window(["route"], ["along"])
    lead_exprs = ", ".join(
        f"lead(struct(stretch, routes), {k}) OVER ({route_window})"
        for k in range(1, _LOOKAHEAD + 1)
    )
    transitions = route_sections.selectExpr(
        "*", f"array_compact(array({lead_exprs})) AS ahead"
    ).selectExpr("*", "explode(ahead) AS next")
    pairs = aggregate_by(
        transitions,
        [
            "least(stretch, next.stretch) AS first",
            "greatest(stretch, next.stretch) AS second",
        ],
        share="count(1) / max(greatest(routes, next.routes))",
    )
    return pairs.filter(f"share >= {_MIN_SHARED_ROUTE_FRACTION}").drop("share")


def _find_corridor_endpoints(sections: DataFrame) -> DataFrame:
    """Find each component's ``start`` (furthest from its first section) and ``end`` (furthest from ``start``)."""
    position = f"struct({', '.join(POINT_COLUMNS)})"
    over_component = "OVER (PARTITION BY component)"

    def furthest_from(point: str) -> str:
        return f"min_by({position}, {ROW_POINT.dot(Vector.at(f'{point}.'))})"

    anchored = sections.selectExpr(
        "*", f"min_by({position}, stretch) {over_component} AS anchor"
    ).selectExpr("*", f"{furthest_from('anchor')} {over_component} AS tip")
    return aggregate_by(
        anchored,
        ["component"],
        start="first(tip)",
        end=furthest_from("tip"),
        stretches="count(1)",
    )
