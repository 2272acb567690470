"""Positions of airports and cities, and the paths of routes.

Geometry depends only on a segment's two airports. Jobs therefore compute it once per distinct route, regardless of
traffic volume, and join the segments back afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyarc.functions import sphere
from skyarc.functions.sphere import END, PATH_COLUMNS, START
from skyarc.operators.distance_join import PointIndex
from skyarc.operators.relational import aggregate_by
from skyarc.plans.limits import repartition_across_cores
from skyarc.schemas import CITY, ROUTE

ROUTE_OF_SEGMENT = [
    "least(takeoff_location, landing_location) AS airport_a",
    "greatest(takeoff_location, landing_location) AS airport_b",
]


def select_with_position(
    places: DataFrame, select_exprs: Sequence[str], prefix: str = ""
) -> DataFrame:
    """Select ``select_exprs`` and the unit vector for every airport or city row that has a position."""
    return places.filter(sphere.has_position()).selectExpr(
        *select_exprs, *sphere.unit_vector().named(prefix)
    )


def with_route(segments: DataFrame) -> DataFrame:
    """Add each segment's route: its two airport codes in ascending order."""
    return segments.selectExpr("*", *ROUTE_OF_SEGMENT)


def flown_routes(segments: DataFrame) -> DataFrame:
    """Return one row per route, with its count of ``segments`` in both directions and their ``last_takeoff``."""
    return aggregate_by(
        segments,
        ROUTE_OF_SEGMENT,
        segments="count(1)",
        last_takeoff="max(takeoff_time)",
    )


def with_airport_path(
    df: DataFrame, airports: DataFrame, endpoint_columns: Sequence[str] = ROUTE
) -> DataFrame:
    """Add the path between the airports in the two ``endpoint_columns``, dropping rows without a path."""
    return sphere.with_path(_with_ends(df, airports, endpoint_columns, "inner"))


def with_length(
    df: DataFrame, airports: DataFrame, endpoint_columns: Sequence[str] = ROUTE
) -> DataFrame:
    """Add the ``length`` in metres of the path between the endpoints, or null for rows without a path."""
    with_endpoints = _with_ends(df, airports, endpoint_columns, "left")
    return with_endpoints.selectExpr(
        *df.columns, f"{sphere.path_length(START, END)} AS length"
    )


def planned_paths(probes: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Return ``keep_columns`` and the path for every row whose takeoff and landing coordinates define one."""
    takeoff, landing = (
        (f"{endpoint}_latitude", f"{endpoint}_longitude")
        for endpoint in ("takeoff", "landing")
    )
    valid_probes = probes.filter(
        f"{sphere.has_position(*takeoff)} AND {sphere.has_position(*landing)}"
    )
    endpoint_exprs = [
        *sphere.unit_vector(*takeoff).named("start_"),
        *sphere.unit_vector(*landing).named("end_"),
    ]
    return sphere.with_path(valid_probes.selectExpr(*keep_columns, *endpoint_exprs))


def index_cities(cities: DataFrame) -> PointIndex:
    """Build a spatial index for distance joins from the ``cities`` rows that have a position."""
    return PointIndex(select_with_position(cities, CITY).distinct())


def cities_near(
    paths: DataFrame, city_index: PointIndex, radius_m: str | float
) -> DataFrame:
    """Return one row per path and city strictly within ``radius_m``, with the ``distance`` of the city's nearest row.

    The non-geometry columns of ``paths`` identify its rows and are preserved.
    """
    keys = [name for name in paths.columns if name not in PATH_COLUMNS]
    return aggregate_by(
        city_index.near_paths(repartition_across_cores(paths, *keys), radius_m),
        [*keys, *CITY],
        distance="min(distance)",
    )


def _with_ends(
    df: DataFrame, airports: DataFrame, endpoint_columns: Sequence[str], how: str
) -> DataFrame:
    for join_key, prefix in zip(endpoint_columns, ("start_", "end_")):
        df = df.join(
            select_with_position(airports, [f"iatacode AS {join_key}"], prefix),
            join_key,
            how,
        )
    return df
