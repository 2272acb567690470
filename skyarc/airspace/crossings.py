"""Find route crossings across the whole network.

The spatial join pairs only distinct routes that share a grid cell. The number of routes is bounded by the airport
table, so the join does not grow with traffic volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyarc.functions import times
from skyarc.functions.sphere import ROW_POINT, PATH_COLUMNS, POINT_COLUMNS
from skyarc.operators.components import connected_components, with_component
from skyarc.operators.ordered import top_k_per_group, window
from skyarc.operators.places import planned_paths, with_airport_path, with_route
from skyarc.operators.relational import union_by_name, aggregate_by
from skyarc.operators.route_sets import (
    ROUTE_SET,
    distinct_route_sets,
    members,
    numbered_routes,
    with_route_number,
)
from skyarc.operators.touch_join import PathIndex
from skyarc.plans.staging import Staged, lookup, stage
from skyarc.schemas import ROUTE

_NO_SHARED_AIRPORT = (
    "airport_a NOT IN (other_a, other_b) AND airport_b NOT IN (other_a, other_b)"
)


def find_crossing_route_pairs(routes: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the unique pairs of intersecting ``routes`` with no shared airport, with an intersection ``x, y, z``.

    The second route is ``other_a, other_b``, and its ``extra_cols`` are prefixed with ``other_``.
    """
    left = routes.select(*ROUTE, *extra_cols, *PATH_COLUMNS)
    renames = {
        "airport_a": "other_a",
        "airport_b": "other_b",
        **{name: f"other_{name}" for name in extra_cols},
    }
    return PathIndex(left.withColumnsRenamed(renames)).touching(
        left, f"airport_a < other_a AND {_NO_SHARED_AIRPORT}"
    )


def build_crossing_map(segments: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the traffic and crossing point of each pair of flown routes that intersect without sharing an airport."""
    pairs = find_crossing_route_pairs(
        numbered_routes(segments, airports).frame, "segments"
    )
    return pairs.selectExpr(
        *ROUTE,
        "other_a",
        "other_b",
        "segments",
        "other_segments",
        f"{ROW_POINT.latitude()} AS latitude",
        f"{ROW_POINT.longitude()} AS longitude",
    )


def count_crossed_traffic(
    probes: DataFrame, segments: DataFrame, airports: DataFrame
) -> DataFrame:
    """Count the routes and segments intersecting each probe, with their latest takeoff; nulls if it has no path."""
    paths = planned_paths(probes, ["seq"])
    routes = numbered_routes(segments, airports).frame.select(
        "route", "segments", "last_takeoff", *PATH_COLUMNS
    )
    contributions = [
        probes.select("seq"),
        paths.selectExpr("seq", "0L AS routes", "0L AS segments"),
        PathIndex(routes)
        .touching(paths)
        .selectExpr("seq", "1L AS routes", "segments", "last_takeoff"),
    ]
    return aggregate_by(
        union_by_name(contributions),
        ["seq"],
        routes="sum(routes)",
        segments="sum(segments)",
        last_takeoff="max(last_takeoff)",
    )


def count_crossings_per_flight(segments: DataFrame, airports: DataFrame) -> DataFrame:
    """For each flight id, count its ``legs`` and the distinct legs of other flights that intersect its path.

    The crossing count is the total traffic on all routes that intersect the flight's routes, minus its own traffic.
    The union of those routes is computed once per distinct route set, using bitmaps with 64 routes per word. The
    traffic for each word is then summed by bit plane.
    """
    flight_routes = stage(
        aggregate_by(
            with_route(segments),
            ["flight_id", *ROUTE],
            legs="count(1)",
            traffic="count(DISTINCT takeoff_location, takeoff_time)",
        )
    ).frame
    routes = stage(
        _with_bitmap_position(
            with_airport_path(
                aggregate_by(flight_routes, ROUTE, traffic="sum(traffic)"), airports
            )
        ),
        busiest="coalesce(max(traffic), 1)",
    )
    flights = stage(
        aggregate_by(
            flight_routes.filter("flight_id IS NOT NULL").join(
                routes.lookup.select(*ROUTE, "route"), ROUTE, "left"
            ),
            ["flight_id"],
            legs="sum(legs)",
            own="sum(IF(route IS NULL, 0, traffic))",
            routes=ROUTE_SET,
        )
    ).frame
    route_sets = stage(distinct_route_sets(flights).drop("flights")).frame
    crossed_traffic = route_sets.join(
        _sum_crossed_traffic(route_sets, routes), "set_id"
    )
    return flights.join(lookup(crossed_traffic), "routes", "left").selectExpr(
        "flight_id", "legs", "coalesce(reached, 0) - own AS crossings"
    )


def find_daily_components(segments: DataFrame, airports: DataFrame) -> DataFrame:
    """Group each UTC day's segments into connected components of intersecting paths, keyed by minimum ``segment_id``.

    Each node is a (day, route) pair. Clustering by shared airport merges most of a day's nodes without any geometry,
    so intersections are only computed for nodes outside the day's largest cluster.
    """
    routes = numbered_routes(segments, airports)
    with_day = segments.selectExpr("*", f"{times.utc_day('takeoff_time')} AS day")
    nodes = stage(
        aggregate_by(
            with_route_number(with_day, routes),
            ["day", "route", *ROUTE],
            node="min(segment_id)",
            size="count(1)",
        )
    ).frame

    node_airports = nodes.selectExpr(
        "day", "node", f"explode(array({', '.join(ROUTE)})) AS airport"
    ).repartition("day")
    airport_edges = node_airports.selectExpr(
        "node", f"min(node) OVER ({window(['day', 'airport'])}) AS first"
    )
    clustered = with_component(nodes, connected_components(airport_edges), "node")
    clusters = stage(
        clustered.selectExpr("day", "route", *ROUTE, "size", "component AS cluster")
    )
    components = connected_components(_find_cluster_edges(clusters, routes))
    groups = with_component(clusters.frame, components, "cluster").selectExpr(
        "day",
        *ROUTE,
        "component",
        "sum(size) OVER (PARTITION BY component) AS group_size",
    )
    return (
        with_route(with_day)
        .join(lookup(groups), ["day", *ROUTE], "left")
        .selectExpr(
            "segment_id",
            "day",
            "coalesce(component, segment_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def _find_cluster_edges(clusters: Staged, routes: Staged) -> DataFrame:
    """Return the pairs of clusters whose routes intersect on the same day."""
    sizes = aggregate_by(clusters.frame, ["day", "cluster"], nodes="count(1)")
    largest = top_k_per_group(sizes, ["day"], ["nodes DESC", "cluster"], 1)
    remaining_nodes = stage(
        clusters.frame.join(largest, "cluster", "left_anti").select(
            "day", "route", "cluster"
        )
    ).frame

    index = PathIndex(
        routes.frame.join(remaining_nodes, "route", "left_semi").select(
            "route", *PATH_COLUMNS
        )
    )
    intersections = lookup(
        index.touching(
            routes.frame.selectExpr("route AS other_route", *PATH_COLUMNS)
        ).drop(*POINT_COLUMNS)
    )
    other_nodes = clusters.lookup.selectExpr(
        "day", "route AS other_route", "cluster AS other_cluster"
    )
    pairs = remaining_nodes.join(intersections, "route").join(
        other_nodes, ["day", "other_route"]
    )
    return pairs.select("cluster", "other_cluster").distinct()


def _sum_crossed_traffic(route_sets: DataFrame, routes: Staged) -> DataFrame:
    """For each ``set_id``, sum the traffic on all routes that intersect any route in the set, as ``reached``."""
    intersections = PathIndex(
        routes.frame.select("word", "bit", *PATH_COLUMNS)
    ).touching(routes.frame.select("route", *PATH_COLUMNS))
    bitmaps = lookup(
        aggregate_by(intersections, ["route", "word"], touched="bit_or(bit)")
    )
    set_bitmaps = aggregate_by(
        members(route_sets).join(bitmaps, "route"),
        ["set_id", "word"],
        touched="bit_or(touched)",
    )

    # Bit plane k of a word marks the routes whose traffic count has bit k set.
    bit_positions = range(routes.observed["busiest"].bit_length())
    planes = aggregate_by(
        routes.frame,
        ["word"],
        **{f"plane_{k}": f"bit_or(bit * getbit(traffic, {k}))" for k in bit_positions},
    )
    word_traffic = " + ".join(
        f"{2**k}L * bit_count(touched & plane_{k})" for k in bit_positions
    )
    return aggregate_by(
        set_bitmaps.join(routes.lookup_of(planes), "word"),
        ["set_id"],
        reached=f"sum({word_traffic})",
    )


def _with_bitmap_position(routes: DataFrame) -> DataFrame:
    """Assign each route an id and a bitmap ``word`` and ``bit``. Nearby routes share words to keep bitmaps compact."""
    octants = [
        f"int({end}_{axis} > 0)" for end in ("start", "end") for axis in POINT_COLUMNS
    ]
    region = " + ".join(
        f"{2**k} * {octant_bit}" for k, octant_bit in enumerate(octants)
    )
    return (
        routes.selectExpr("*", f"bigint({region}) AS region")
        .selectExpr(
            "*",
            f"shiftleft(region, 40) + row_number() OVER ({window(['region'], ROUTE)}) - 1 AS route",
        )
        .selectExpr(
            "* EXCEPT (region)",
            "shiftright(route, 6) AS word",
            "shiftleft(1L, int(route & 63)) AS bit",
        )
    )
