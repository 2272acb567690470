"""Time-range and interval-overlap counts, computed from running totals without enumerating the pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyarc.functions import times
from skyarc.operators.ordered import RunningAggregate, with_preceding
from skyarc.operators.relational import union_by_name, aggregate_by
from skyarc.plans.staging import stage

_TIME_BUCKET_MICROS = 3 * times.HOUR


def range_terms(
    events: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    keep_columns: Sequence[str],
) -> DataFrame:
    """Return two rows per range, whose ``term`` values sum to the weight of the same-key events in that range.

    ``events`` has the integer columns ``at`` and ``weight``. ``ranges`` has ``low`` (inclusive), ``high`` (exclusive)
    and ``keep_columns``. The caller sums the terms, so several ranges can share one aggregation.
    """
    bounds = ranges.selectExpr(
        *dict.fromkeys([*keys, *keep_columns]),
        "inline(array(struct(low AS at, -1 AS sign), struct(high AS at, 1 AS sign)))",
    )
    timeline = union_by_name([bounds, events.select(*keys, "at", "weight")])
    running_totals = with_preceding(
        timeline,
        keys,
        ["at", "sign NULLS LAST"],
        earlier=RunningAggregate("sum", "weight"),
    )
    return running_totals.filter("sign IS NOT NULL").selectExpr(
        *keep_columns, "sign * earlier AS term"
    )


def overlap_totals(
    probes: DataFrame,
    intervals: DataFrame,
    allowed_keys: DataFrame,
    group_columns: Sequence[str],
) -> DataFrame:
    """Return the overlap count (``overlaps``) and smallest overlapping interval id (``first_id``) per probe group.

    Probes are grouped by ``group_columns``. Both sides run from ``low`` to ``high`` in epoch microseconds. An interval
    has an ``id``, and its other columns are its keys. A pair counts only if it matches on the keys common to both
    sides, and matches one of the distinct rows of ``allowed_keys``.

    Overlap involves two inequalities, which a running total cannot evaluate. Intervals are therefore grouped into
    bundles by an anchor timestamp that they all contain. A probe starting at or before the anchor overlaps those that
    start before its end; a later probe overlaps those that end after its start. The number of bundles joined to a
    probe depends on key cardinality and interval length, not on the number of intervals.
    """
    keys = [
        column for column in intervals.columns if column not in ("id", "low", "high")
    ]
    # An interval at least 2**k long contains a multiple of 2**k.
    anchored = intervals.selectExpr(
        "*", "low + pmod(-low, shiftleft(1L, length(bin(high - low)) - 1)) AS anchor"
    )
    bound_aggs = {
        f"{func}_{bound}": f"{func}({bound})"
        for func in ("min", "max")
        for bound in ("low", "high")
    }
    bundles = aggregate_by(
        anchored, [*keys, "anchor"], size="count(1)", least_id="min(id)", **bound_aggs
    )
    bundles = stage(bundles.selectExpr("*", "monotonically_increasing_id() AS bundle"))

    bucketed_bundles = stage(
        bundles.frame.selectExpr("*", _explode_time_buckets("min_low", "max_high"))
    )
    bucketed_probes = probes.selectExpr("*", _explode_time_buckets("low", "high"))
    join_keys = [*(key for key in keys if key in probes.columns), "slot"]
    if bucketed_bundles.is_small:
        candidates = bucketed_probes.join(bucketed_bundles.lookup, join_keys).join(
            allowed_keys, allowed_keys.columns, "left_semi"
        )
    else:
        # Too large to broadcast: expand the bundles by their allowed keys first, to join on the full probe key.
        expanded_bundles = bucketed_bundles.frame.join(
            allowed_keys, [column for column in allowed_keys.columns if column in keys]
        )
        candidates = bucketed_probes.join(
            expanded_bundles,
            [
                *join_keys,
                *(column for column in allowed_keys.columns if column not in keys),
            ],
        )

    # Use the bundle's totals when a probe overlaps all its intervals; only partial overlaps need an interval scan.
    is_full_overlap = "low < min_high AND max_low < high"
    is_first_overlap_bucket = f"low < max_high AND min_low < high AND greatest(low, min_low) >= slot * {_TIME_BUCKET_MICROS}"
    matches = candidates.filter(is_first_overlap_bucket).selectExpr(
        *group_columns,
        "size",
        "least_id",
        "low",
        "high",
        f"IF({is_full_overlap}, NULL, bundle) AS bundle",
        "anchor",
    )
    overlap_aggs = {
        "overlaps": "sum(size)",
        "first_id": "min(least_id)",
        "anchor": "min(anchor)",
    }
    match_totals = stage(
        aggregate_by(matches, [*group_columns, "low", "high", "bundle"], **overlap_aggs)
    )
    probe_bounds = match_totals.frame.filter("bundle IS NOT NULL").selectExpr(
        *group_columns,
        "bundle",
        "low <= anchor AS by_start",
        "IF(low <= anchor, high, -low) AS at",
    )
    interval_bounds = anchored.join(bundles.lookup, [*keys, "anchor"]).selectExpr(
        "bundle", "id", "stack(2, true, low, false, -high) AS (by_start, at)"
    )
    running_totals = with_preceding(
        union_by_name([probe_bounds, interval_bounds]),
        ["bundle", "by_start"],
        ["at", "id"],
        overlaps=RunningAggregate("sum", "IF(id IS NULL, 0L, 1L)"),
        first_id=RunningAggregate("min", "id"),
    )
    subtotals = union_by_name(
        [
            match_totals.frame.filter("bundle IS NULL"),
            running_totals.filter("id IS NULL AND overlaps > 0"),
        ]
    )
    return aggregate_by(
        subtotals, group_columns, overlaps="sum(overlaps)", first_id="min(first_id)"
    )


def _explode_time_buckets(low: str, high: str) -> str:
    return f"explode(sequence({times.floor_div(low, _TIME_BUCKET_MICROS)}, {times.floor_div(high, _TIME_BUCKET_MICROS)})) AS slot"
