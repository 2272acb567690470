"""Match flights to the cities they pass. Distances are computed once per route and city, never per segment."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyarc.functions import sphere, times
from skyarc.functions.sphere import PATH_COLUMNS
from skyarc.operators.distance_join import PointIndex
from skyarc.operators.ordered import with_row_index, window
from skyarc.operators.places import (
    cities_near,
    index_cities,
    select_with_position,
    with_airport_path,
    with_route,
)
from skyarc.operators.relational import null_safe_join, union_by_name, aggregate_by
from skyarc.operators.route_sets import (
    ROUTE_SET,
    distinct_route_sets,
    members,
    numbered_routes,
    with_route_number,
)
from skyarc.plans.branches import run_concurrently
from skyarc.plans.limits import repartition_across_cores
from skyarc.plans.staging import lookup, stage
from skyarc.schemas import CITY, ROUTE
from skyarc.search.flybys import EQUALLY_CLOSE_M, FlybySearch
from skyarc.traffic.estimates import FLIGHT_SKETCH, MERGED_FLIGHTS

# With 128 or more groups in a task, Spark falls back to sort-based aggregation and sorts every row with its sketch.
_CITIES_PER_TASK = 120


def find_closest_passes(
    segments: DataFrame, airports: DataFrame, cities: DataFrame, radius_km: float = 10
) -> DataFrame:
    """Return the minimum distance, and the earliest segment at it, for each flight and city within the radius."""
    radius_m = radius_km * 1000
    routed_segments = with_route(segments)
    nearby_cities = _find_cities_near_routes(
        routed_segments, airports, index_cities(cities), radius_m + EQUALLY_CLOSE_M
    )
    flight_routes = aggregate_by(
        routed_segments,
        ["flight_id", *ROUTE],
        first="min(struct(takeoff_time, segment_id))",
    )
    # A flight has at most one row per route, so its passes can share a partition, avoiding a second shuffle.
    closest = (
        repartition_across_cores(flight_routes, "flight_id")
        .join(lookup(nearby_cities), ROUTE)
        .selectExpr(
            "*", f"min(distance) OVER ({window(['flight_id', *CITY])}) AS least"
        )
        .filter(f"least < {radius_m} AND distance <= least + {EQUALLY_CLOSE_M}D")
    )
    return aggregate_by(
        closest, ["flight_id", *CITY], least="min(least)", first="min(first)"
    ).selectExpr(
        "flight_id",
        *CITY,
        f"{sphere.round_half_even('least')} AS distance_m",
        "first.segment_id",
        "first.takeoff_time",
    )


def aggregate_overflights(
    segments: DataFrame, airports: DataFrame, cities: DataFrame, radius_km: float = 50
) -> DataFrame:
    """Count the segments, distinct flights and routes within the radius of each city, with the latest takeoff time."""
    routes = numbered_routes(segments, airports)
    paths = routes.frame.select("route", "segments", "last_takeoff", *PATH_COLUMNS)
    nearby_cities = stage(cities_near(paths, index_cities(cities), radius_km * 1000))

    flights = aggregate_by(
        with_route_number(segments.filter("flight_id IS NOT NULL"), routes),
        ["flight_id"],
        routes=ROUTE_SET,
    )
    city_route_sets = (
        members(distinct_route_sets(flights))
        .join(nearby_cities.lookup, "route")
        .select("set_id", "flights", *CITY)
    )
    return aggregate_by(
        union_by_name(
            [cities.select(*CITY), nearby_cities.frame, city_route_sets.distinct()]
        ),
        CITY,
        segments="coalesce(sum(segments), 0)",
        flights="coalesce(sum(flights), 0)",
        routes="count(route)",
        last_takeoff="max(last_takeoff)",
    )


def estimate_distinct_flights(
    segments: DataFrame, airports: DataFrame, cities: DataFrame, radius_km: float = 500
) -> DataFrame:
    """Estimate the number of distinct flights within the radius of each city, using one sketch per route.

    Sketches are bounded in size. Each is shuffled once to every block of cities that its route passes, then merged
    into the per-city sketches there. Merge order slightly affects the estimate, so it is kept deterministic.
    """
    identified_segments = with_route(segments.filter("flight_id IS NOT NULL"))
    sketches, (city_ids, num_cities) = run_concurrently(
        segments.sparkSession,
        lambda: stage(aggregate_by(identified_segments, ROUTE, sketch=FLIGHT_SKETCH)),
        lambda: with_row_index(
            cities.select(*CITY).distinct().orderBy(*reversed(CITY))
        ),
    )
    city_ids = stage(city_ids)
    index = PointIndex(
        select_with_position(
            null_safe_join(cities, city_ids.lookup, CITY), ["number"]
        ).distinct()
    )
    paths = with_airport_path(sketches.frame.select(*ROUTE), airports)
    nearby_cities = index.near_paths(
        repartition_across_cores(paths, *ROUTE), radius_km * 1000
    )
    city_sketches = (
        aggregate_by(
            nearby_cities,
            [*ROUTE, f"int(number div {_CITIES_PER_TASK}) AS block"],
            passed="collect_set(number)",
        )
        .join(sketches.lookup, ROUTE)
        .repartitionById(num_cities // _CITIES_PER_TASK + 1, "block")
        .sortWithinPartitions(*ROUTE)
        .selectExpr("block", "sketch", "explode(passed) AS number")
    )
    estimates = aggregate_by(city_sketches, ["block", "number"], flights=MERGED_FLIGHTS)
    return city_ids.frame.join(estimates, "number", "left").selectExpr(
        *CITY, "coalesce(flights, 0) AS flights"
    )


def get_latest_flights(
    segments: DataFrame,
    airports: DataFrame,
    cities: DataFrame,
    radius_km: float = 100,
    n: int = 3,
) -> DataFrame:
    """Return the ``n`` latest flights within the radius of each city, by the takeoff time of their closest segment."""
    city_ids = stage(
        cities.select(*CITY)
        .distinct()
        .selectExpr("*", "monotonically_increasing_id() AS question")
    )
    areas = select_with_position(
        null_safe_join(cities, city_ids.lookup, CITY),
        ["question AS area", f"{radius_km} * 1000D AS radius"],
    )
    queries = city_ids.frame.selectExpr("question", "question AS area", f"{n}L AS n")
    results = FlybySearch.around(
        areas, segments, numbered_routes(segments, airports)
    ).answer(queries)
    return results.join(city_ids.lookup, "question").select(
        *CITY, "rank", "flight_id", "takeoff_time", "mdist"
    )


def find_countries_passed(
    segments: DataFrame, airports: DataFrame, cities: DataFrame, radius_km: float = 100
) -> DataFrame:
    """List, for each flight ID, the countries whose cities it ``passed`` and those ``overflown`` without a stop."""
    identified_segments = with_route(segments.filter("flight_id IS NOT NULL"))
    routes = stage(identified_segments.select(*ROUTE).distinct()).frame
    index = PointIndex(
        select_with_position(
            cities.filter("country IS NOT NULL"), ["country"]
        ).distinct()
    )
    passes = index.near_paths(
        with_airport_path(repartition_across_cores(routes, *ROUTE), airports),
        radius_km * 1000,
    )
    stops = routes.selectExpr(
        "*", f"explode(array({', '.join(ROUTE)})) AS iatacode"
    ).join(airports, "iatacode")
    countries = union_by_name(
        [
            passes.selectExpr(*ROUTE, "country AS passed"),
            stops.selectExpr(*ROUTE, "country AS stopped"),
        ]
    )
    return aggregate_by(
        identified_segments.join(lookup(countries.distinct()), ROUTE, "left"),
        ["flight_id"],
        passed="sort_array(collect_set(passed))",
        overflown="sort_array(array_except(collect_set(passed), collect_set(stopped)))",
    )


def aggregate_monthly_passes(
    segments: DataFrame,
    airports: DataFrame,
    city_index: PointIndex,
    radius_km: float = 25,
) -> DataFrame:
    """Aggregate segments within the radius by city and UTC takeoff month: count, minimum distance, latest takeoff."""
    month = f"{times.utc_month('takeoff_time')} AS month"
    traffic = stage(
        aggregate_by(
            with_route(segments),
            [*ROUTE, month],
            passes="count(1)",
            last_takeoff="max(takeoff_time)",
        )
    )
    return aggregate_by(
        _find_cities_near_routes(
            traffic.frame, airports, city_index, radius_km * 1000
        ).join(traffic.lookup, ROUTE),
        [*CITY, "month"],
        passes="sum(passes)",
        closest_m=sphere.round_half_even("min(distance)"),
        last_takeoff="max(last_takeoff)",
    )


def _find_cities_near_routes(
    routes: DataFrame, airports: DataFrame, city_index: PointIndex, radius_m: float
) -> DataFrame:
    return cities_near(
        with_airport_path(routes.select(*ROUTE).distinct(), airports),
        city_index,
        radius_m,
    )
