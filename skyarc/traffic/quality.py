"""Data quality checks for anomalies that the store's validation rules do not catch."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyarc.functions import times
from skyarc.operators.ordered import RunningAggregate, medians, with_preceding
from skyarc.operators.relational import aggregate_by
from skyarc.plans.staging import lookup
from skyarc.schemas import LEG, LINK


def find_continuity_breaks(segments: DataFrame) -> DataFrame:
    """Find segments that depart before their flight's previous landing, or from a different airport."""
    previous_leg = RunningAggregate(
        "last", "struct(segment_id, landing_location, landing_time)"
    )
    legs = segments.filter("flight_id IS NOT NULL").select(
        "segment_id", "flight_id", *LEG
    )
    return (
        with_preceding(
            legs, ["flight_id"], ["takeoff_time", "segment_id"], previous=previous_leg
        )
        .selectExpr(
            "segment_id",
            "flight_id",
            "previous.segment_id AS previous_segment_id",
            "takeoff_location != previous.landing_location AS airport_jump",
            "takeoff_time < previous.landing_time AS time_overlap",
        )
        .filter("airport_jump OR time_overlap")
    )


def find_duration_outliers(segments: DataFrame, factor: int = 3) -> DataFrame:
    """Find segments more than ``factor`` times shorter or longer than the median for their origin and destination."""
    durations = segments.selectExpr(
        "segment_id", *LINK, f"{times.FLYING_MICROS} AS micros"
    )
    verdict_expr = f"""CASE
        WHEN {factor}D * micros < median THEN 'too_short'
        WHEN micros > {factor} * median THEN 'too_long' END"""
    return (
        durations.join(lookup(medians(durations, LINK, "micros")), LINK)
        .selectExpr(
            "segment_id",
            *LINK,
            f"micros / {times.SECOND} AS duration_s",
            f"median / {times.SECOND} AS median_s",
            f"{verdict_expr} AS verdict",
        )
        .filter("verdict IS NOT NULL")
    )


def find_late_requests(
    segments: DataFrame, allowed_lateness_micros: int = times.HOUR
) -> DataFrame:
    """Find requests whose first takeoff precedes that of an earlier request by more than the allowed lateness."""
    requests = aggregate_by(
        segments, ["seq"], segments="count(1)", first_takeoff="min(takeoff_time)"
    )
    lateness_expr = times.micros_between("first_takeoff", "newest_before")
    return (
        with_preceding(
            requests,
            [],
            ["seq"],
            newest_before=RunningAggregate("max", "first_takeoff"),
        )
        .filter(f"{lateness_expr} > {allowed_lateness_micros}")
        .selectExpr("*", f"{lateness_expr} div {times.SECOND} AS late_s")
    )


def find_shared_legs(segments: DataFrame) -> DataFrame:
    """Find physical legs stored under multiple flight ids, with those ids and the segment count."""
    counts_by_flight = aggregate_by(segments, [*LEG, "flight_id"], segments="count(1)")
    legs = aggregate_by(
        counts_by_flight,
        LEG,
        flight_ids="sort_array(collect_list(flight_id))",
        segments="sum(segments)",
    )
    return legs.filter("array_size(flight_ids) > 1")
