"""Earliest-deadline-first scheduling of unit-time jobs, using sorts and running sums instead of a loop over slots.

Jobs are ranked by deadline (``urgency``). The set of slots taken by the most urgent jobs depends neither on the other
jobs nor on their own order: they form a queue, and a slot is free for other jobs if and only if that queue is empty.
Counting a release as +1 and a slot as -1, this happens where the running sum reaches a new minimum.

A single pass evaluates seven urgency thresholds at once and splits both jobs and slots into eight *cohorts*, which
gives every slot the first octal digit of its job's urgency. Repeating the pass within each cohort gives the next
digit. A large cohort is partitioned into time *frames*, each of which is joined with its initial queue lengths.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import DataFrame

from skyarc.operators.ordered import RunningAggregate, window, with_rank_by_ranges
from skyarc.operators.relational import aggregate_by
from skyarc.plans.limits import repartition_across_cores
from skyarc.plans.staging import stage

_DIGIT_BITS = 3
_LIMITS = range(2**_DIGIT_BITS - 1)
# A cohort whose urgencies differ only in these low-order bits is finished in a single task.
_LOCAL_BITS = 3 * _DIGIT_BITS


def schedule_earliest_deadline_first(
    jobs: DataFrame, num_jobs: int, ties: Sequence[str]
) -> DataFrame:
    """Assign each job the first zero-based ``slot`` at or after its ``release`` that no higher-priority job takes.

    Jobs are prioritised by ``deadline``, then by the tie-breaker columns ``ties``. They must leave no slot idle, which
    holds if, for each ``t`` up to ``num_jobs``, at least ``t`` jobs are released before slot ``t``.
    """
    ranked = with_rank_by_ranges(jobs, [], ["deadline", *ties]).selectExpr(
        *jobs.columns, "rank - 1 AS urgency"
    )
    slots = jobs.sparkSession.range(num_jobs).selectExpr(
        "id AS moment", "true AS is_slot", "0L AS urgency"
    )
    events = slots.unionByName(
        ranked.selectExpr("release AS moment", "false AS is_slot", "urgency")
    )

    for shift in reversed(range(_LOCAL_BITS, (num_jobs - 1).bit_length(), _DIGIT_BITS)):
        events = _split_across_frames(events, shift, frame_slots=isqrt(num_jobs))
    events = repartition_across_cores(
        events.selectExpr("*", f"shiftright(urgency, {_LOCAL_BITS}) AS frame"), "frame"
    )
    for shift in reversed(range(0, _LOCAL_BITS, _DIGIT_BITS)):
        events = _with_digit(
            _with_running_minima(events, shift), shift, ["0"] * len(_LIMITS)
        )
    return ranked.join(
        events.filter("is_slot").selectExpr("urgency", "moment AS slot"), "urgency"
    ).drop("urgency")


def _split_across_frames(events: DataFrame, shift: int, frame_slots: int) -> DataFrame:
    framed = stage(
        _with_running_minima(
            events.selectExpr("*", f"moment DIV {frame_slots} AS frame"), shift
        ),
        as_table=True,
    )
    frame_stats = aggregate_by(
        framed.frame,
        ["cohort", "frame"],
        **{f"total_{limit}": f"sum({_queue_delta(shift, limit)})" for limit in _LIMITS},
        **{f"low_{limit}": f"min(low_{limit})" for limit in _LIMITS},
    )
    cohort_window = window(["cohort"], ["frame"])
    start_exprs = (
        f"{RunningAggregate('sum', f'total_{limit}').before(cohort_window)} AS start_{limit}"
        for limit in _LIMITS
    )
    queue_exprs = (
        f"start_{limit} - least({RunningAggregate('min', f'start_{limit} + low_{limit}').before(cohort_window)}, 0) AS queue_{limit}"
        for limit in _LIMITS
    )
    queue_lengths = framed.lookup_of(
        frame_stats.selectExpr("*", *start_exprs).selectExpr(
            "cohort", "frame", *queue_exprs
        )
    )
    events_with_queues = framed.frame.join(queue_lengths, ["cohort", "frame"])
    return _with_digit(
        events_with_queues, shift, [f"queue_{limit}" for limit in _LIMITS]
    ).drop("frame")


def _with_running_minima(events: DataFrame, shift: int) -> DataFrame:
    """Add a ``low`` column per threshold: the running sum within the cohort and frame at a new minimum, else 0."""
    event_window = window(["frame", "cohort"], ["moment", "is_slot"])
    sum_exprs = (
        f"sum({_queue_delta(shift, limit)}) OVER ({event_window} ROWS UNBOUNDED PRECEDING) AS sum_{limit}"
        for limit in _LIMITS
    )
    min_exprs = (
        f"IF(sum_{limit} < least({RunningAggregate('min', f'sum_{limit}').before(event_window)}, 0), sum_{limit}, 0) AS low_{limit}"
        for limit in _LIMITS
    )
    cohort_events = events.selectExpr(
        "*", f"shiftright(urgency, {shift + _DIGIT_BITS}) AS cohort"
    )
    return cohort_events.selectExpr("*", *sum_exprs).selectExpr(
        *cohort_events.columns, *min_exprs
    )


def _with_digit(events: DataFrame, shift: int, queue_exprs: Sequence[str]) -> DataFrame:
    """Set each slot's next urgency digit to the number of thresholds whose queue is empty at that slot."""
    digit = " + ".join(
        f"bigint(low_{limit} + {queue_length} < 0)"
        for limit, queue_length in zip(_LIMITS, queue_exprs)
    )
    return events.selectExpr(
        "moment",
        "is_slot",
        f"urgency + shiftleft({digit}, {shift}) AS urgency",
        "frame",
    )


def _queue_delta(shift: int, limit: int) -> str:
    return f"IF(is_slot, -1, int(shiftright(urgency, {shift}) % {2**_DIGIT_BITS} <= {limit}))"
