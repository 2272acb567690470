"""Nearest-neighbour searches from cities to airports and routes, with no distance limit."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyarc.operators.distance_join import PointIndex, find_k_nearest
from skyarc.operators.places import (
    flown_routes,
    select_with_position,
    with_airport_path,
)
from skyarc.operators.relational import null_safe_join, aggregate_by
from skyarc.plans.limits import repartition_across_cores
from skyarc.plans.staging import stage
from skyarc.schemas import CITY, ROUTE

_AIRPORT_RADII_M = (380e3, 3000e3)
_ROUTE_RADII_M = (45e3, 750e3)


def find_closest_airports(
    cities: DataFrame, airports: DataFrame, segments: DataFrame, k: int = 3
) -> DataFrame:
    """Return the ``k`` nearest airports with departures for each city that has coordinates."""
    departures = aggregate_by(
        segments, ["takeoff_location AS iatacode"], departures="count(1)"
    )
    index = PointIndex(
        select_with_position(
            airports.join(departures, "iatacode"), ["iatacode", "departures"]
        )
    )

    def search(pending: DataFrame, radius_m: float) -> DataFrame:
        pairs = index.near_points(repartition_across_cores(pending, *CITY), radius_m)
        return aggregate_by(
            pairs, [*CITY, "iatacode", "departures"], distance="min(distance)"
        )

    nearest = find_k_nearest(
        select_with_position(cities, CITY).distinct(),
        search,
        CITY,
        ["iatacode"],
        k,
        _AIRPORT_RADII_M,
    )
    return nearest.select(*CITY, "rank", "iatacode", "distance_m", "departures")


def find_closest_route(
    cities: DataFrame, airports: DataFrame, segments: DataFrame
) -> DataFrame:
    """Return each city's nearest flown route, or nulls if the city has no coordinates or no route has a path."""
    routes = stage(
        repartition_across_cores(
            with_airport_path(flown_routes(segments).drop("last_takeoff"), airports),
            *ROUTE,
        )
    ).frame

    def search(pending: DataFrame, radius_m: float) -> DataFrame:
        # Only the closest match per city is kept, so multiple rows for a city need not be aggregated first.
        return PointIndex(pending).near_paths(routes, radius_m)

    nearest = find_k_nearest(
        select_with_position(cities, CITY).distinct(),
        search,
        CITY,
        ROUTE,
        1,
        _ROUTE_RADII_M,
    )
    all_cities = null_safe_join(cities.select(*CITY).distinct(), nearest, CITY, "left")
    return all_cities.select(*CITY, *ROUTE, "distance_m", "segments")
