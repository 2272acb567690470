"""Tables maintained from a stream of itineraries, which may be duplicated or arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyarc.ingest.itineraries import (
    get_accepted_legs,
    deduplicate_requests,
    get_rejected_requests,
)
from skyarc.operators.ordered import top_k_per_group
from skyarc.operators.places import with_airport_path, with_route
from skyarc.plans.staging import lookup, stage
from skyarc.schemas import LEG, ROUTE
from skyarc.search.crossings import index_flights
from skyarc.streaming.runner import StreamRunner, read_parquet_stream


class LatestItineraries:
    """Maintains the latest valid itinerary (highest ``seq``) for each flight."""

    def __init__(self, runner: StreamRunner, airports: DataFrame):
        self._runner, self._airports = runner, airports
        schema = "flight_id BIGINT, seq BIGINT, airports ARRAY<STRING>, takeoff_time TIMESTAMP, landing_time TIMESTAMP"
        self.table = runner.store.keyed_table(
            "latest_itineraries", schema, ["flight_id"], precedence=["seq DESC"]
        )

    def start(self, itineraries: DataFrame) -> StreamingQuery:
        """Start or resume the stream."""
        candidates = itineraries.filter(
            "flight_id IS NOT NULL AND array_size(stops) > 1"
        )
        return self._runner.start("latest_itineraries", candidates, self._write)

    def _write(self, batch: DataFrame, tag: str) -> None:
        valid_itineraries = batch.join(
            lookup(get_rejected_requests(batch, self._airports)), "seq", "left_anti"
        ).selectExpr(
            "flight_id",
            "seq",
            "stops.airport AS airports",
            "get(stops, 0).takeoff_time AS takeoff_time",
            "try_element_at(stops, -1).landing_time AS landing_time",
        )
        self.table.upsert(
            top_k_per_group(valid_itineraries, ["flight_id"], ["seq DESC"], 1), tag
        )


class DistinctLegs:
    """Deduplicates valid legs, regardless of how late the duplicates arrive.

    Two streams are chained through an intermediate directory. The first validates whole requests, which requires an
    aggregation that append mode does not support. The second deduplicates legs using Spark's state store.
    """

    _SCHEMA = (
        "flight_id BIGINT, takeoff_location STRING, takeoff_time TIMESTAMP, "
        "landing_location STRING, landing_time TIMESTAMP"
    )

    def __init__(self, runner: StreamRunner, airports: DataFrame):
        self._runner, self._airports = runner, airports
        self._valid_legs = f"{runner.store.root}/valid_legs"
        self.table = runner.store.table("distinct_legs", self._SCHEMA)

    def start(self, itineraries: DataFrame) -> list[StreamingQuery]:
        """Start or resume both streams."""
        validation_query = self._runner.start(
            "valid_legs", itineraries, self._hand_over
        )
        legs = read_parquet_stream(
            itineraries.sparkSession, self._SCHEMA, f"{self._valid_legs}/*.parquet"
        )
        return [
            validation_query,
            self._runner.start(
                "distinct_legs", legs.dropDuplicates(), self.table.append
            ),
        ]

    def _hand_over(self, batch: DataFrame, _tag: str) -> None:
        # A replayed batch is written twice, which is safe because the second stream deduplicates its legs.
        legs = get_accepted_legs(deduplicate_requests(batch), self._airports)
        legs.select("flight_id", *LEG).distinct().write.mode("append").parquet(
            self._valid_legs
        )


class CrossingAlerts:
    """Emits an alert for each new valid leg that intersects the stored path of a watched flight other than its own.

    The stream is stateless. Requests are deduplicated within each batch, and across batches by an anti join against
    the existing alerts.
    """

    _SCHEMA = (
        "watched_flight_id BIGINT, seq BIGINT, leg_no INT, flight_id BIGINT, "
        "takeoff_location STRING, landing_location STRING, takeoff_time TIMESTAMP"
    )

    def __init__(
        self,
        runner: StreamRunner,
        watched_flights: DataFrame,
        segments: DataFrame,
        airports: DataFrame,
    ):
        self._runner, self._airports = runner, airports
        self._watched = index_flights(watched_flights, segments, airports)
        self.table = runner.store.table("crossing_alerts", self._SCHEMA)

    def start(self, itineraries: DataFrame) -> StreamingQuery:
        """Start or resume the stream."""
        return self._runner.start(
            "crossing_alerts", itineraries, self._write, staged=False
        )

    def _write(self, batch: DataFrame, tag: str) -> None:
        valid_legs = get_accepted_legs(deduplicate_requests(batch), self._airports)
        legs = stage(with_route(valid_legs), first="min(seq)", last="max(seq)")
        crossings = self._watched.touching(
            with_airport_path(legs.frame.select(*ROUTE).distinct(), self._airports)
        )
        watched_by_route = lookup(
            crossings.selectExpr("own_flight AS watched_flight_id", *ROUTE).distinct()
        )
        # The range filter lets the scan prune the row groups of older requests.
        existing_alerts = self.table.read().filter(
            F.col("seq").between(legs.observed["first"], legs.observed["last"])
        )
        new_legs = legs.frame.join(
            existing_alerts.select("seq").distinct(), "seq", "left_anti"
        )
        self.table.append(
            new_legs.join(watched_by_route, ROUTE).filter(
                "NOT flight_id <=> watched_flight_id"
            ),
            tag,
        )
