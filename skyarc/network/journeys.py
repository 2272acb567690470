"""Earliest-arrival search, using the stored legs as a timetable.

A *label* records the time by which a traveller who starts on a given day can be at an airport. A traveller who starts
earlier can always wait, so a label is dominated, and pruned, if a later start arrives no later. The remaining labels
split time into intervals, and each leg only needs to be joined to the label whose interval contains its departure.
All start days are therefore searched together, with one scan of the legs per transfer.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyarc.functions import times
from skyarc.operators.ordered import RunningAggregate, window, with_preceding
from skyarc.operators.relational import union_by_name, aggregate_by
from skyarc.plans.staging import Staged, lookup, stage, stage_step
from skyarc.schemas import LEG, LINK

_TIME_BUCKET_MICROS = 14 * times.DAY


def busiest_airport(segments: DataFrame) -> str | None:
    """Return the airport code with the most takeoffs (the smallest on a tie), or ``None`` if there are no segments."""
    busiest = (
        segments.groupBy("takeoff_location")
        .count()
        .orderBy(F.desc("count"), "takeoff_location")
        .first()
    )
    return busiest and busiest.takeoff_location


def earliest_arrivals_from(
    segments: DataFrame, origin: str | None, transfer_micros: int = 30 * times.MINUTE
) -> DataFrame:
    """Return the earliest ``arrival`` per destination from midnight of each UTC day with a takeoff at ``origin``."""
    origin_col = F.lit(origin).cast("string")
    day = F.expr(times.period_index("takeoff_time", times.DAY))
    days = stage(
        segments.select(
            day.alias("day"), (F.col("takeoff_location") == origin_col).alias("starts")
        ).distinct(),
        first="coalesce(min(IF(starts, day, NULL)), 0)",
        last="coalesce(max(day), 0)",
    )
    start_days = days.frame.filter("starts").select("day")
    labels = _search(
        start_days.select(
            origin_col.alias("airport"), "day", F.expr(f"day * {times.DAY} AS ready")
        ),
        _non_dominated_legs(segments.filter(F.col("landing_location") != origin_col)),
        transfer_micros,
        end_of_time=(days.observed["last"] + 1) * times.DAY,
    )
    # Backfill: each label covers the start days after the previous label's day, up to and including its own.
    first_covered_day = f"coalesce(lag(day) OVER ({window(['airport'], ['day'])}) + 1, {days.observed['first']})"
    return (
        labels.filter(F.col("airport") != origin_col)
        .selectExpr("*", f"{first_covered_day} AS first_served")
        .selectExpr("airport", "ready", "explode(sequence(first_served, day)) AS day")
        .join(days.lookup_of(start_days), "day", "left_semi")
        .select(
            F.expr("date_from_unix_date(int(day)) AS day"),
            F.col("airport").alias("destination"),
            origin_col.alias("origin"),
            F.expr(f"timestamp_micros(ready - {transfer_micros}) AS arrival"),
        )
    )


def _search(
    initial_labels: DataFrame, legs: DataFrame, transfer_micros: int, end_of_time: int
) -> DataFrame:
    """Extend the ``airport, day, ready`` labels by one leg per iteration until no new label survives pruning."""
    timetable = legs.selectExpr(
        "takeoff_location AS airport",
        f"{times.period_index('takeoff_time', _TIME_BUCKET_MICROS)} AS slot",
        "unix_micros(takeoff_time) AS leaves",
        "landing_location",
        f"unix_micros(landing_time) + {transfer_micros} AS ready_there",
    )
    time_buckets = f"sequence({times.floor_div('ready', _TIME_BUCKET_MICROS)}, {times.floor_div('until', _TIME_BUCKET_MICROS)})"
    labels = _prune_dominated_labels(
        0, initial_labels.selectExpr("*", "true AS fresh"), end_of_time
    )
    for step in count(1):
        intervals = labels.frame.filter("fresh AND ready < until").selectExpr(
            "*", f"explode({time_buckets}) AS slot"
        )
        connecting_legs = timetable.join(lookup(intervals), ["airport", "slot"]).filter(
            "ready <= leaves AND leaves < until"
        )
        candidate_labels = aggregate_by(
            connecting_legs,
            ["landing_location AS airport", "day"],
            ready="min(ready_there)",
            fresh="true",
        )
        existing_labels = labels.frame.selectExpr(
            "airport", "day", "ready", "false AS fresh"
        )
        labels = _prune_dominated_labels(
            step, union_by_name([existing_labels, candidate_labels]), end_of_time
        )
        if not labels.observed["fresh"]:
            break
    return labels.frame


def _non_dominated_legs(segments: DataFrame) -> DataFrame:
    """Drop legs dominated by another leg on the same link that departs no earlier and lands no later.

    The denser the timetable, the smaller the fraction of it that the search has to rescan on each iteration.
    """
    order_by = ["takeoff_time DESC", "landing_time"]
    with_best_landing = with_preceding(
        segments.select(*LEG),
        LINK,
        order_by,
        best=RunningAggregate("min", "landing_time"),
    )
    return stage(
        with_best_landing.filter("best IS NULL OR landing_time < best").drop("best"),
        as_table=True,
    ).frame


def _prune_dominated_labels(step: int, labels: DataFrame, end_of_time: int) -> Staged:
    """Drop labels dominated by one with the same or a later start day.

    Adds ``until``, the exclusive end of the interval in which each remaining label is optimal.
    """
    latest_first = window(["airport"], ["day DESC", "ready", "fresh"])
    intervals = labels.selectExpr(
        "*",
        f"min(ready) OVER ({latest_first} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS until",
    )
    non_dominated = intervals.filter("until IS NULL OR ready < until").fillna(
        {"until": end_of_time}
    )
    return stage_step(step, non_dominated, fresh="count_if(fresh)")
