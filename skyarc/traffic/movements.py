"""Takeoffs and landings over time. Functions that do not use an ordered scan also support streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyarc.functions import times
from skyarc.operators.ordered import RunningAggregate, window, with_preceding
from skyarc.operators.relational import union_by_name, aggregate_by
from skyarc.plans.staging import stage

_MOVEMENT_COUNT_EXPRS = {
    "departures": "count_if(is_takeoff)",
    "arrivals": "count_if(NOT is_takeoff)",
}


def explode_movements(segments: DataFrame) -> DataFrame:
    """Unpivot each segment into takeoff and landing rows with ``iatacode``, ``instant`` and ``is_takeoff``."""
    return segments.selectExpr(
        "stack(2, takeoff_location, takeoff_time, true, landing_location, landing_time, false)"
        " AS (iatacode, instant, is_takeoff)"
    )


def count_hourly_movements(segments: DataFrame) -> DataFrame:
    """Count departures and arrivals per airport and UTC hour."""
    hour_expr = (
        f"timestamp_micros({times.period_index('instant', times.HOUR)} * {times.HOUR})"
    )
    return aggregate_by(
        explode_movements(segments),
        ["iatacode", f"{hour_expr} AS hour_start"],
        **_MOVEMENT_COUNT_EXPRS,
    )


def count_daily_movements(segments: DataFrame) -> DataFrame:
    """Count departures and arrivals per airport and UTC day, with a rolling seven-day total of both."""
    rolling_window = f"{window(['iatacode'], ['unix_date(day)'])} RANGE BETWEEN 6 PRECEDING AND CURRENT ROW"
    daily_counts = aggregate_by(
        explode_movements(segments),
        ["iatacode", f"{times.utc_day('instant')} AS day"],
        **_MOVEMENT_COUNT_EXPRS,
    )
    return daily_counts.selectExpr(
        "*", f"sum(departures + arrivals) OVER ({rolling_window}) AS movements_7d"
    )


def find_peak_hours(segments: DataFrame) -> DataFrame:
    """Find each airport's busiest 60-minute window starting at a movement, breaking ties by earliest start.

    Uses a running sum in descending time order: each movement adds 1 at its timestamp and subtracts 1 an hour earlier.
    """
    events = explode_movements(segments).selectExpr(
        "iatacode",
        f"stack(2, unix_micros(instant), 1, unix_micros(instant) - {times.HOUR}, -1) AS (at, change)",
    )
    deltas = stage(
        aggregate_by(
            events,
            ["iatacode", "at"],
            change="sum(change)",
            movements="count_if(change > 0)",
        )
    )
    running_totals = with_preceding(
        deltas.frame,
        ["iatacode"],
        ["at DESC"],
        at_most=deltas.rows,
        later=RunningAggregate("sum", "change"),
    )
    peaks = aggregate_by(
        running_totals.filter("movements > 0"),
        ["iatacode"],
        peak="max(struct(later + change AS size, -at AS earliness))",
        movements="sum(movements)",
    )
    return peaks.selectExpr(
        "iatacode",
        "timestamp_micros(-peak.earliness) AS peak_start",
        "peak.size AS peak_movements",
        "movements",
    )


def compute_peak_airborne(segments: DataFrame) -> DataFrame:
    """Compute the peak number of concurrently airborne segments per UTC day, and when it was first reached."""
    # The count changes only at movements, but a day may start at its peak, so add an event for each midnight in flight.
    takeoff_day = times.period_index("takeoff_time", times.DAY)
    landing_day = times.period_index("landing_time", times.DAY)
    midnights = segments.filter(f"{takeoff_day} < {landing_day}").selectExpr(
        f"explode(sequence({takeoff_day} + 1, {landing_day})) AS day"
    )
    events = union_by_name(
        [
            explode_movements(segments).selectExpr(
                "unix_micros(instant) AS at", "IF(is_takeoff, 1, -1) AS change"
            ),
            midnights.selectExpr(f"day * {times.DAY} AS at", "0 AS change"),
        ]
    )
    running_totals = with_preceding(
        aggregate_by(events, ["at"], change="sum(change)"),
        [],
        ["at"],
        before=RunningAggregate("sum", "change"),
    )
    peaks = aggregate_by(
        running_totals.filter("before + change > 0"),
        [f"{times.utc_day('timestamp_micros(at)')} AS day"],
        peak="max(struct(before + change AS size, -at AS earliness))",
    )
    return peaks.selectExpr(
        "day",
        "peak.size AS peak_airborne",
        "timestamp_micros(-peak.earliness) AS peak_time",
    )
