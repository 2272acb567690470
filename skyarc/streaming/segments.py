"""Tables maintained from a stream of segments, which may arrive out of order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyarc.cities.exposure import aggregate_monthly_passes
from skyarc.functions import times
from skyarc.operators.latest import NEWEST_FIRST
from skyarc.operators.ordered import RunningAggregate, top_k_per_group, with_preceding
from skyarc.operators.places import index_cities
from skyarc.operators.relational import union_by_name, aggregate_by
from skyarc.plans.limits import task_rows
from skyarc.plans.staging import lookup, stage
from skyarc.schemas import CITY
from skyarc.sources.store import Batch
from skyarc.streaming.runner import StreamRunner
from skyarc.traffic.movements import count_hourly_movements


class HourlyMovements:
    """Counts takeoffs and landings per airport and UTC hour in a stateful aggregation, upserting changed counts."""

    def __init__(self, runner: StreamRunner):
        self._runner = runner
        schema = (
            "iatacode STRING, hour_start TIMESTAMP, departures BIGINT, arrivals BIGINT"
        )
        self.table = runner.store.keyed_table(
            "hourly_movements", schema, ["iatacode", "hour_start"]
        )

    def start(self, segments: DataFrame) -> StreamingQuery:
        """Start or resume the stream."""
        return self._runner.start(
            "hourly_movements",
            count_hourly_movements(segments),
            self.table.upsert,
            "update",
        )


class DepartureBoard:
    """Maintains the latest departures, up to ``size`` per airport. The output table is the only state."""

    _SCHEMA = (
        "iatacode STRING, rank BIGINT, "
        "segment_id BIGINT, flight_id BIGINT, takeoff_time TIMESTAMP, landing_location STRING"
    )

    def __init__(self, runner: StreamRunner, size: int = 10):
        self._runner, self._size = runner, size
        self.table = runner.store.table("departure_board", self._SCHEMA)

    def start(self, segments: DataFrame) -> StreamingQuery:
        """Start or resume the stream."""
        departures = segments.selectExpr(
            "takeoff_location AS iatacode",
            "segment_id",
            "flight_id",
            "takeoff_time",
            "landing_location",
        )
        return self._runner.start("departure_board", departures, self._write)

    def _write(self, batch: DataFrame, tag: str) -> None:
        candidates = batch.unionByName(self.table.read().drop("rank"))
        self.table.replace(
            top_k_per_group(
                candidates, ["iatacode"], [*NEWEST_FIRST, "segment_id"], self._size
            ),
            tag,
        )


class CityOverflights:
    """Aggregates overflights per city and month, merging each batch's totals into the matching stored rows."""

    _KEY = [*CITY, "month"]
    _SCHEMA = (
        "name STRING, province STRING, country STRING, month DATE, "
        "passes BIGINT, closest_m BIGINT, last_takeoff TIMESTAMP"
    )

    def __init__(
        self,
        runner: StreamRunner,
        airports: DataFrame,
        cities: DataFrame,
        radius_km: float = 25,
    ):
        self._runner = runner
        self._airports = airports
        self._cities = index_cities(cities)
        self._radius_km = radius_km
        self.table = runner.store.keyed_table(
            "city_overflights", self._SCHEMA, self._KEY
        )

    def start(self, segments: DataFrame) -> StreamingQuery:
        """Start or resume the stream."""
        legs = segments.select("takeoff_location", "landing_location", "takeoff_time")
        return self._runner.start("city_overflights", legs, self._write)

    def _write(self, batch: DataFrame, tag: str) -> None:
        batch_totals = stage(
            aggregate_monthly_passes(
                batch, self._airports, self._cities, self._radius_km
            )
        )
        combined = batch_totals.frame.unionByName(
            self.table.read(among=batch_totals.lookup.select(*self._KEY))
        )
        totals = aggregate_by(
            combined,
            self._KEY,
            passes="sum(passes)",
            closest_m="min(closest_m)",
            last_takeoff="max(last_takeoff)",
        )
        self.table.upsert(totals, tag)


class FlightTrips:
    """Sessionizes the legs of each flight id into trips, separated by long gaps on the ground.

    The stored trips are the only state. Each new leg starts as a one-leg trip and is merged with its flight's trips.
    """

    _KEY = ["flight_id", "trip_start"]

    def __init__(self, runner: StreamRunner, max_gap_micros: int = 6 * times.HOUR):
        self._runner = runner
        self._pause_micros = max_gap_micros
        schema = (
            "flight_id BIGINT, trip_start TIMESTAMP, trip_end TIMESTAMP, legs BIGINT"
        )
        self.table = runner.store.keyed_table("flight_trips", schema, self._KEY)

    def start(self, segments: DataFrame) -> StreamingQuery:
        """Start or resume the stream."""
        legs = segments.filter("flight_id IS NOT NULL").selectExpr(
            "flight_id",
            "takeoff_time AS trip_start",
            "landing_time AS trip_end",
            "1L AS legs",
        )
        return self._runner.start("flight_trips", legs, self._write)

    def _write(self, batch: DataFrame, tag: str) -> None:
        sessionized = self._with_merged_start(
            union_by_name(
                [batch, self._within_reach(batch).selectExpr("*", "true AS stored")]
            )
        )
        trips = aggregate_by(
            sessionized,
            ["flight_id", "merged_start AS trip_start"],
            trip_end="max(trip_end)",
            legs="sum(legs)",
            changed="count(stored) < count(1)",
            removed="false",
        )
        tombstones = sessionized.filter(
            "stored AND trip_start != merged_start"
        ).selectExpr(*self._KEY, "true AS removed")
        self.table.upsert(union_by_name([trips.filter("changed"), tombstones]), tag)

    def _within_reach(self, batch: DataFrame) -> DataFrame:
        """Return the stored trips that may merge with the new legs, pruning files by time and flight id."""
        max_gap = f"INTERVAL {self._pause_micros} MICROSECONDS"
        bounds = stage(
            aggregate_by(
                batch,
                ["flight_id"],
                since=f"min(trip_start) - {max_gap}",
                until=f"max(trip_end) + {max_gap}",
            ),
            first_id="min(flight_id)",
            last_id="max(flight_id)",
            earliest="coalesce(unix_micros(min(since)), 0)",
        )
        # Safe to push down: trip_end never decreases, until the trip is deleted by a tombstone with a null trip_end.
        is_recent = F.col("trip_end") >= F.timestamp_micros(
            F.lit(bounds.observed["earliest"])
        )
        in_id_range = F.col("flight_id").between(
            bounds.observed["first_id"], bounds.observed["last_id"]
        )
        trips = self.table.read(
            bounds.lookup.select("flight_id"),
            where=in_id_range & (is_recent | F.col("removed")),
        )
        candidates = trips.join(bounds.lookup, "flight_id").filter(
            "trip_end >= since AND trip_start <= until"
        )
        return candidates.select(batch.columns)

    def _with_merged_start(self, trips: DataFrame) -> DataFrame:
        """Add ``merged_start``, the start of each trip's session. A new session begins after each long gap."""
        staged_trips = stage(trips)
        scan_by_flight = partial(
            with_preceding, keys=["flight_id"], at_most=staged_trips.rows
        )
        gap_expr = times.micros_between("landed", "trip_start")
        with_boundaries = scan_by_flight(
            staged_trips.frame,
            order=["trip_start"],
            landed=RunningAggregate("max", "trip_end"),
        ).selectExpr(
            "*", f"IF({gap_expr} <= {self._pause_micros}, NULL, trip_start) AS opens"
        )
        forward_filled = scan_by_flight(
            with_boundaries,
            order=["trip_start", "opens NULLS LAST"],
            opened=RunningAggregate("max", "opens"),
        )
        return stage(
            forward_filled.selectExpr(
                *trips.columns, "coalesce(opens, opened) AS merged_start"
            )
        ).frame


class Stopovers:
    """Joins a stream of landings to the takeoffs of their next legs.

    A stream-stream outer join would delay unmatched landings until the watermark passed. Instead, they are written
    immediately, and the unmatched row is retracted when a matching takeoff arrives.

    Rows can be arbitrarily late, so state can never be evicted. Movements are kept in a table rather than as
    individual state store entries, and each batch is joined to the stored movements of the same requests.
    """

    _SCHEMA = "segment_id BIGINT, next_segment_id BIGINT, iatacode STRING, landing_time TIMESTAMP, next_takeoff TIMESTAMP"
    _MOVEMENTS = "seq BIGINT, next_leg BIGINT, iatacode STRING, lands BOOLEAN, segment_id BIGINT, at BIGINT"
    _STOP = ["seq", "next_leg", "iatacode"]

    def __init__(self, runner: StreamRunner, max_stopover_micros: int = 6 * times.HOUR):
        self._runner = runner
        self._longest_micros = max_stopover_micros
        self.table = runner.store.keyed_table(
            "stopovers", self._SCHEMA, ["segment_id", "next_segment_id"]
        )
        self._movements = runner.store.table("stopover_movements", self._MOVEMENTS)

    def start(self, segments: DataFrame) -> StreamingQuery:
        """Start or resume the stream."""
        landings = segments.selectExpr(
            "seq",
            "leg_no + 1L AS next_leg",
            "landing_location AS iatacode",
            "true AS lands",
            "segment_id",
            "unix_micros(landing_time) AS at",
        )
        takeoffs = segments.selectExpr(
            "seq",
            "bigint(leg_no) AS next_leg",
            "takeoff_location AS iatacode",
            "false AS lands",
            "segment_id",
            "unix_micros(takeoff_time) AS at",
        )
        return self._runner.start(
            "stopovers", union_by_name([landings, takeoffs]), self._write, staged=False
        )

    def _write(self, batch: DataFrame, tag: str) -> None:
        if self.table.changes.find(tag):
            return
        self._movements.append(batch, tag)
        movements = self._with_earlier(self._movements.find(tag))
        landings = movements.filter("lands").alias("landing")
        takeoffs = movements.filter("NOT lands").alias("takeoff")
        same_stop = " AND ".join(f"landing.{key} = takeoff.{key}" for key in self._STOP)
        join_condition = F.expr(
            f"{same_stop} AND takeoff.at - landing.at BETWEEN 0 AND {self._longest_micros}"
        )
        # A landing from an earlier batch may be stored as unmatched, so emit a tombstone for that row too.
        changes = (
            landings.join(takeoffs, join_condition, "left")
            .filter("landing.is_new OR takeoff.is_new")
            .selectExpr(
                "landing.segment_id",
                "takeoff.segment_id AS next_segment_id",
                "landing.iatacode",
                "timestamp_micros(landing.at) AS landing_time",
                "timestamp_micros(takeoff.at) AS next_takeoff",
                "explode(IF(landing.is_new, array(false), array(false, true))) AS removed",
            )
        )
        self.table.upsert(
            changes.withColumn(
                "next_segment_id", F.expr("IF(removed, NULL, next_segment_id)")
            ),
            tag,
        )

    def _with_earlier(self, latest_batch: Batch) -> DataFrame:
        """Return the latest movements, flagged ``is_new``, plus at least the earlier ones for the same requests."""
        new_movements = self._movements.read([latest_batch])
        min_seq, max_seq, row_count = new_movements.selectExpr(
            "min(seq)", "max(seq)", "count(1)"
        ).first()
        # The range filter lets the scan prune the row groups of other requests.
        history = self._movements.read(
            [batch for batch in self._movements.batches() if batch != latest_batch]
        )
        history = history.filter(F.col("seq").between(min_seq, max_seq))
        if row_count <= task_rows(new_movements.sparkSession):
            history = history.join(
                lookup(new_movements.select("seq").distinct()), "seq", "left_semi"
            )
        return union_by_name(
            [
                new_movements.selectExpr("*", "true AS is_new"),
                history.selectExpr("*", "false AS is_new"),
            ]
        )
