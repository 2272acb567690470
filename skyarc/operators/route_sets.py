"""Group flights by the set of routes that they fly, so that work which depends only on that set is done once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyarc.operators.places import flown_routes, with_airport_path, with_route
from skyarc.operators.relational import aggregate_by
from skyarc.plans.limits import repartition_across_cores
from skyarc.plans.staging import Staged, stage
from skyarc.schemas import ROUTE

ROUTE_SET = "sort_array(collect_set(route))"


def numbered_routes(segments: DataFrame, airports: DataFrame) -> Staged:
    """Stage the flown routes that have a path, with their totals, path and a compact surrogate key ``route``.

    Routes are repartitioned across all cores for geodesic joins. The sum of ``segments`` is an observed metric.
    """
    return with_numbered_paths(flown_routes(segments), airports)


def with_numbered_paths(routes: DataFrame, airports: DataFrame) -> Staged:
    """Like :func:`numbered_routes`, for routes that already have a ``segments`` count."""
    paths = with_airport_path(repartition_across_cores(routes, *ROUTE), airports)
    return stage(
        paths.selectExpr("*", "monotonically_increasing_id() AS route"),
        segments="coalesce(sum(segments), 0)",
    )


def with_route_number(segments: DataFrame, routes: Staged) -> DataFrame:
    """Add each segment's route and its surrogate key, dropping segments without a path."""
    return with_route(segments).join(routes.lookup.select(*ROUTE, "route"), ROUTE)


def members(route_sets: DataFrame) -> DataFrame:
    """Explode ``routes`` into one row per ``set_id`` and ``route``, partitioned by ``set_id``."""
    return repartition_across_cores(route_sets, "set_id").selectExpr(
        "* EXCEPT (routes)", "explode(routes) AS route"
    )


def distinct_route_sets(flights: DataFrame) -> DataFrame:
    """Group ``flight_id, routes`` rows into distinct route sets, each with a ``set_id`` and a ``flights`` count.

    Set size is bounded by the route network, regardless of how many segments a flight has.
    """
    return aggregate_by(
        flights, ["routes"], set_id="min(flight_id)", flights="count(1)"
    )
