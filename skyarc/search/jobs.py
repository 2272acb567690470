"""Search jobs over the probe tables in a data directory. Invalid probes are quarantined under ``store_dir``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from skyarc.ingest.loading import quarantine
from skyarc.operators.route_sets import numbered_routes
from skyarc.plans.branches import run_concurrently
from skyarc.plans.staging import stage
from skyarc.search import corridors, crossings, departures, flights, flybys, lookups
from skyarc.sources.store import Store
from skyarc.sources.tables import read_tables

log = logging.getLogger(__name__)


def crossing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legs of other flights that touch or cross each requested flight's path, newest first."""
    return crossings.crossing_legs(
        *read_tables(spark, data_dir, "crossing_probes", "segments", "airports")
    )


def concurrent_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segments that intersect a leg of each requested flight and were airborne at the same time."""
    return crossings.airborne_crossings(
        *read_tables(spark, data_dir, "crossing_probes", "segments", "airports")
    )


def segment_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from each requested segment's path to the path of every stored segment."""
    return crossings.distances_to_segments(
        *read_tables(spark, data_dir, "segment_probes", "segments", "airports")
    )


def cities_near_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities strictly within the radius of each requested flight's path, ordered by name."""
    tables = read_tables(
        spark, data_dir, "corridor_probes", "segments", "airports", "cities"
    )
    return corridors.cities_near_flights(*tables)


def min_city_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum distance from each requested flight to each city within the radius."""
    tables = read_tables(
        spark, data_dir, "corridor_probes", "segments", "airports", "cities"
    )
    return corridors.flight_city_distances(*tables)


def select_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored segments of each requested flight, ordered by takeoff time."""
    return flights.timetables(
        *read_tables(spark, data_dir, "corridor_probes", "segments")
    )


def visible_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each requested flight was stored at request time, to identify stale results."""
    return flights.stored_so_far(
        *read_tables(spark, data_dir, "corridor_probes", "segments")
    )


def flight_city_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute when each leg of a requested flight passes each nearby city."""
    return corridors.city_timeline(
        *read_tables(
            spark, data_dir, "corridor_probes", "segments", "airports", "cities"
        )
    )


def city_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities within the radius of each planned path, with their distances."""
    return corridors.cities_near_paths(
        *read_tables(spark, data_dir, "path_probes", "cities")
    )


def path_nearest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five cities nearest to each planned path."""
    return corridors.cities_nearest_paths(
        *read_tables(spark, data_dir, "path_probes", "cities")
    )


def locate_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every stored segment with the coordinates of both airports and its path length."""
    return lookups.located_segments(
        *read_tables(spark, data_dir, "segments", "airports")
    )


def match_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airport codes that match the pattern of each departures request."""
    return lookups.matching_codes(
        *read_tables(spark, data_dir, "airport_probes", "airports")
    )


def resolve_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each city request's patterns to a single city, or report why resolution failed."""
    return lookups.resolve_cities(
        *read_tables(spark, data_dir, "city_probes", "cities")
    ).drop("n", "dist_km")


def recent_departures(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the flight ids of the latest departures from the airports matching each request."""
    probes, segments = read_tables(spark, data_dir, "airport_probes", "segments")
    results, _ = run_concurrently(
        spark,
        lambda: departures.latest_departures(probes, segments),
        lambda: _report_errors(
            departures.refused_departure_probes(probes), Store(spark, store_dir)
        ),
    )
    return results.drop("takeoff_time")


def recent_departures_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest departures for each request, using the store's state as of request time."""
    return departures.latest_departures(
        *read_tables(spark, data_dir, "airport_probes", "segments"), as_of=True
    )


def flights_near_city(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the latest flights that passed within the radius of each requested city, with their minimum distances."""
    probes, segments, airports, cities = read_tables(
        spark, data_dir, "city_probes", "segments", "airports", "cities"
    )
    resolved, routes = run_concurrently(
        spark,
        lambda: lookups.resolve_cities(probes, cities),
        lambda: numbered_routes(segments, airports),
    )
    results, _ = run_concurrently(
        spark,
        lambda: flybys.flights_near_positions(resolved, segments, routes),
        lambda: _report_errors(
            flybys.refused_city_probes(resolved), Store(spark, store_dir)
        ),
    )
    return results.drop("takeoff_time")


def flights_near_city_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest flights near each requested city, using the store's state as of request time."""
    tables = read_tables(
        spark, data_dir, "city_probes", "segments", "airports", "cities"
    )
    return flybys.flights_near_cities(*tables, as_of=True)


def _report_errors(rejected_df: DataFrame, store: Store) -> None:
    errors = stage(rejected_df)
    if errors.rows:
        quarantine(store, errors.frame)
        log.warning(
            "%d probes are errors; their seq and reason are in %s",
            errors.rows,
            store.quarantine.folder,
        )
