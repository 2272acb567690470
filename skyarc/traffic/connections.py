"""Connection reports: stopover ground times, onward departures and return flights."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyarc.functions import times
from skyarc.operators.intervals import range_terms
from skyarc.operators.ordered import RunningAggregate, medians, with_preceding
from skyarc.operators.relational import union_by_name, aggregate_by
from skyarc.plans.staging import stage
from skyarc.schemas import LEG


def ground_times(segments: DataFrame) -> DataFrame:
    """Compute per-airport statistics of the ground time between consecutive legs of a request."""
    legs = segments.select("seq", "leg_no", "segment_id", *LEG)
    previous_landing = RunningAggregate(
        "last", "struct(landing_location, landing_time)"
    )
    stopovers = stage(
        with_preceding(legs, ["seq"], ["leg_no", "segment_id"], landed=previous_landing)
        .filter(
            "takeoff_location = landed.landing_location AND takeoff_time >= landed.landing_time"
        )
        .selectExpr(
            "takeoff_location AS iatacode",
            f"{times.micros_between('landed.landing_time', 'takeoff_time')} AS micros",
        )
    ).frame
    stats = aggregate_by(
        stopovers,
        ["iatacode"],
        stopovers="count(1)",
        mean="avg(micros)",
        max="max(micros)",
    )
    return stats.join(
        medians(stopovers, ["iatacode"], "micros"), "iatacode"
    ).selectExpr(
        "iatacode",
        "stopovers",
        *(f"{stat} / {times.SECOND} AS {stat}_s" for stat in ("mean", "median", "max")),
    )


def onward_counts(
    segments: DataFrame,
    min_transfer_micros: int = 45 * times.MINUTE,
    max_transfer_micros: int = 4 * times.HOUR,
) -> DataFrame:
    """Count each arrival's onward departures within the transfer window, excluding direct returns to its origin.

    The count is all departures from the airport in the window minus those to the arrival's origin. Both come from
    running totals, where a null ``toward`` means any destination.
    """
    departures = segments.selectExpr(
        "takeoff_location AS iatacode",
        "explode(array(NULL, landing_location)) AS toward",
        "unix_micros(takeoff_time) AS at",
        "1L AS weight",
    )
    arrivals = segments.selectExpr(
        "segment_id",
        "landing_location AS iatacode",
        "explode(array(NULL, takeoff_location)) AS toward",
        f"unix_micros(landing_time) + {min_transfer_micros} AS low",
        f"unix_micros(landing_time) + {max_transfer_micros + 1} AS high",
    )
    terms = range_terms(
        departures,
        arrivals,
        ["iatacode", "toward"],
        ["segment_id", "iatacode", "toward"],
    )
    return aggregate_by(
        terms,
        ["segment_id", "iatacode"],
        connections="sum(IF(toward IS NULL, term, -term))",
    )


def next_returns(segments: DataFrame) -> DataFrame:
    """Find the first direct return departure after each segment lands.

    Arrivals and departures are unioned into one timeline per airport pair and scanned in descending time order.
    """
    arrivals = segments.selectExpr(
        "landing_location AS here",
        "takeoff_location AS there",
        "landing_time AS at",
        "segment_id",
    )
    departures = segments.selectExpr(
        "takeoff_location AS here",
        "landing_location AS there",
        "takeoff_time AS at",
        "segment_id AS departure_id",
    )
    next_departure = RunningAggregate(
        "min", "IF(departure_id IS NULL, NULL, struct(at, departure_id))"
    )
    timeline = union_by_name([arrivals, departures])
    with_next_departure = with_preceding(
        timeline,
        ["here", "there"],
        ["at DESC", "segment_id NULLS LAST"],
        next=next_departure,
    )
    return with_next_departure.filter("segment_id IS NOT NULL").selectExpr(
        "segment_id",
        "next.departure_id AS return_segment_id",
        "next.at AS return_takeoff",
        f"{times.micros_between('at', 'next.at')} div {times.SECOND} AS wait_s",
    )
