"""Jobs that backfill a stream from a source table in a data directory and return its output table.

The input is split into several deliveries, and the stream is stopped and resumed between them. Output goes to a new
store, or to the one at ``store_dir``, where a rerun processes only unseen rows, however late they arrive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyarc.schemas import TABLES
from skyarc.sources.store import Store
from skyarc.sources.tables import read_table, read_tables
from skyarc.streaming.deliveries import Deliveries
from skyarc.streaming.itineraries import CrossingAlerts, DistinctLegs, LatestItineraries
from skyarc.streaming.requests import ingest_requests, serve_requests
from skyarc.streaming.runner import LiveTable, StreamRunner
from skyarc.streaming.segments import (
    CityOverflights,
    DepartureBoard,
    FlightTrips,
    HourlyMovements,
    Stopovers,
)

_KEYS = {"segments": "segment_id", "itineraries": "seq", "request_log": "seq"}


def stream_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply flight requests to the segment table as they arrive."""
    request_log, airports = read_tables(spark, data_dir, "request_log", "airports")
    runner = _request_runner(Store(spark, store_dir))
    _inbox(runner, "ingest", "request_log").backfill(
        request_log, lambda lines: ingest_requests(runner, lines, airports)
    )
    return runner.store.segments.read().selectExpr(
        "seq", "leg_no", "* EXCEPT (seq, leg_no)"
    )


def stream_answer_requests(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Serve the request log as a stream and return each line's status, response size and stored segments."""
    request_log, airports, cities = read_tables(
        spark, data_dir, "request_log", "airports", "cities"
    )
    runner = _request_runner(Store(spark, store_dir))
    _inbox(runner, "serve", "request_log").backfill(
        request_log, lambda lines: serve_requests(runner, lines, airports, cities)
    )
    return runner.store.outcomes.read()


def stream_latest_itinerary(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Maintain the latest valid itinerary for each flight."""
    return _backfill(
        LatestItineraries, Store(spark, store_dir), data_dir, "itineraries", "airports"
    )


def stream_distinct_legs(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Deduplicate valid legs across redelivered requests and resubmitted flights."""
    return _backfill(
        DistinctLegs, Store(spark, store_dir), data_dir, "itineraries", "airports"
    )


def stream_crossing_alerts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Emit an alert whenever a new leg intersects the path of a watched flight."""
    static_tables = ["crossing_probes", "segments", "airports"]
    return _backfill(
        CrossingAlerts, Store(spark, store_dir), data_dir, "itineraries", *static_tables
    )


def stream_hourly_movements(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Maintain hourly takeoff and landing counts per airport, including late-arriving segments."""
    return _backfill(HourlyMovements, Store(spark, store_dir), data_dir, "segments")


def stream_departure_board(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Maintain the ten latest departures for each airport."""
    return _backfill(DepartureBoard, Store(spark, store_dir), data_dir, "segments")


def stream_city_overflights(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Maintain monthly counts of overflights within 25 km of each city."""
    return _backfill(
        CityOverflights,
        Store(spark, store_dir),
        data_dir,
        "segments",
        "airports",
        "cities",
    )


def stream_flight_trips(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Sessionize the legs of each flight id into trips separated by gaps of more than six hours."""
    return _backfill(FlightTrips, Store(spark, store_dir), data_dir, "segments")


def stream_stopovers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Join landings to takeoffs to find the aircraft that departed again within six hours."""
    return _backfill(Stopovers, Store(spark, store_dir), data_dir, "segments")


def _backfill(
    table_cls: Callable[..., LiveTable],
    store: Store,
    data_dir: str,
    source: str,
    *static_tables: str,
) -> DataFrame:
    """Build a live table from ``static_tables``, backfill it from ``source`` and return its contents."""
    runner = StreamRunner(store)
    live_table = table_cls(runner, *read_tables(store.spark, data_dir, *static_tables))
    _inbox(runner, table_cls.__name__, source).backfill(
        read_table(store.spark, data_dir, source), live_table.start
    )
    return live_table.table.read()


def _request_runner(store: Store) -> StreamRunner:
    """Create a runner whose checkpoints reset when the store is initialised, so earlier loads cannot block new ones."""
    return StreamRunner(store, progress=f"progress/since-{store.segments.generation()}")


def _inbox(runner: StreamRunner, stream_name: str, source: str) -> Deliveries:
    return Deliveries(runner, stream_name, TABLES[source], _KEYS[source])
