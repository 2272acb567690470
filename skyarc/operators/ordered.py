"""Skew-aware ranks and running aggregates within groups of any size.

A window function sorts each group in one task, so sampling is used to detect hot groups that are too large for that.
Their rows are range-partitioned by the sort order, each range is scanned by its own task, and the totals of preceding
ranges are merged in. All other groups use a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyarc.operators.relational import null_safe_join, aggregate_by
from skyarc.plans.limits import parallelism, task_rows
from skyarc.plans.staging import Staged, lookup, stage

_SAMPLES_PER_HOT_GROUP = 100


class RunningAggregate(NamedTuple):
    """An aggregate over preceding rows: ``function`` is ``sum``, ``min``, ``max`` or ``last``. Nulls are ignored."""

    function: str
    value: str

    def before(self, window_spec: str) -> str:
        """Return SQL for the aggregate over the rows that precede the current one in ``window_spec``."""
        agg_expr = (
            f"last({self.value}, true)"
            if self.function == "last"
            else f"{self.function}({self.value})"
        )
        window_expr = f"{agg_expr} OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        return f"coalesce({window_expr}, 0)" if self.function == "sum" else window_expr

    def total(self, position: str) -> str:
        """Return SQL for the aggregate over a whole range, whose rows are ordered by ``position``."""
        if self.function == "last":
            return f"max_by({self.value}, IF({self.value} IS NULL, NULL, {position}))"
        return f"{self.function}({self.value})"

    def combine(self, earlier: str, later: str) -> str:
        """Return SQL that merges the partial aggregates of two consecutive row ranges."""
        templates = {
            "sum": "{0} + {1}",
            "min": "least({0}, {1})",
            "max": "greatest({0}, {1})",
            "last": "coalesce({1}, {0})",
        }
        return templates[self.function].format(earlier, later)


def window(keys: Sequence[str], order: Sequence[str] = ()) -> str:
    """Build an SQL window specification partitioned by ``keys``, for groups known to be small."""
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return (
        f"{partition_clause} ORDER BY {', '.join(order)}" if order else partition_clause
    )


def with_preceding(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    at_most: int | None = None,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group, excluding the current row.

    ``order`` lists column names, each optionally followed by ``DESC`` or ``NULLS LAST``. A sum over no rows is 0;
    the other aggregates are null. ``at_most`` is a known upper bound on group size. Without a small bound,
    ``rows`` is computed more than once, so stage it first if it is expensive.
    """
    window_exprs = [
        f"{agg.before(window(keys, order))} AS {name}" for name, agg in columns.items()
    ]
    return _apply_by_group_size(
        rows,
        keys,
        at_most,
        ordinary=lambda df: df.selectExpr("*", *window_exprs),
        hot=lambda df: _scan_ranges(_range_partition(df, keys, order), keys, columns),
    )


def with_rank(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    at_most: int | None = None,
) -> DataFrame:
    """Add ``rank``, a 1-based row number within each group. See :func:`with_preceding` for the arguments."""
    return _apply_by_group_size(
        rows,
        keys,
        at_most,
        ordinary=lambda df: df.selectExpr(
            "*", f"bigint(row_number() OVER ({window(keys, order)})) AS rank"
        ),
        hot=lambda df: with_rank_by_ranges(df, keys, order),
    )


def with_rank_by_ranges(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Like :func:`with_rank`, for data expected to be skewed towards a few groups. ``rows`` is computed once."""
    return _rank_ranges(_range_partition(rows, keys, order).frame, keys)


def with_row_index(rows: DataFrame) -> tuple[DataFrame, int]:
    """Add a consecutive 0-based ``number`` in arbitrary order without a shuffle; return the rows and their count."""
    staged = stage(
        rows.selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _position",
        )
    )
    if staged.rows <= task_rows(rows.sparkSession):
        coalesced = staged.frame.select(rows.columns).coalesce(1)
        return (
            coalesced.withColumn("number", F.monotonically_increasing_id()),
            staged.rows,
        )
    sizes = aggregate_by(
        staged.frame, ["_range"], _size="count(1)", _first="min(_position)"
    ).coalesce(1)
    preceding_count = RunningAggregate("sum", "_size").before(
        window(["_size > 0"], ["_range"])
    )
    offsets = staged.lookup_of(
        sizes.selectExpr("_range", f"{preceding_count} - _first AS _offset")
    )
    return (
        staged.frame.join(offsets, "_range").selectExpr(
            *rows.columns, "_position + _offset AS number"
        ),
        staged.rows,
    )


def stage_unless_small(rows: DataFrame, at_most: int) -> DataFrame:
    """Stage expensive ``rows`` before an ordered scan, unless ``at_most`` is small enough to skip skew sampling."""
    return rows if at_most <= task_rows(rows.sparkSession) else stage(rows).frame


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their ``rank``.

    For a small constant ``k`` Spark applies the per-group limit before the shuffle, so skew is not a concern.
    """
    ranked = rows.selectExpr(
        "*", f"row_number() OVER ({window(keys, order)}) AS rank"
    ).filter(f"rank <= {k}")
    return ranked.withColumn("rank", F.expr("bigint(rank)"))


def medians(rows: DataFrame, keys: Sequence[str], value_expr: str) -> DataFrame:
    """Compute the exact ``median`` of an integer expression per group, averaging the middle two for even counts."""
    histogram = stage(
        aggregate_by(rows, [*keys, f"{value_expr} AS value"], weight="count(1)")
    )
    totals = aggregate_by(histogram.frame, keys, total="sum(weight)")
    cumulative = with_preceding(
        histogram.frame,
        keys,
        ["value"],
        at_most=histogram.rows,
        below=RunningAggregate("sum", "weight"),
    )
    middle = cumulative.join(lookup(totals), list(keys)).filter(
        "2 * below <= total AND 2 * (below + weight) >= total"
    )
    return aggregate_by(middle, keys, median="(min(value) + max(value)) / 2")


def _apply_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    at_most: int | None,
    ordinary: Callable[[DataFrame], DataFrame],
    hot: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``hot`` to the groups that are too large for one task, and ``ordinary`` to the rest."""
    max_task_rows = task_rows(rows.sparkSession)
    if not keys:
        return hot(rows)
    if at_most is not None and at_most <= max_task_rows:
        return ordinary(rows)

    # Hash collisions are harmless: colliding groups use the same strategy, and both strategies give the same result.
    key_hash = F.xxhash64(*keys)
    fraction = min(1.0, _SAMPLES_PER_HOT_GROUP / max_task_rows)
    sample_counts = (
        rows.sample(fraction, seed=0).groupBy(key_hash.alias("_large")).count()
    )
    hot_keys = stage(
        sample_counts.filter(F.col("count") > max_task_rows * fraction).select("_large")
    )
    if hot_keys.rows == 0:
        return ordinary(rows)
    ordinary_rows, hot_rows = (
        rows.join(hot_keys.lookup, key_hash == F.col("_large"), how)
        for how in ("left_anti", "left_semi")
    )
    return ordinary(ordinary_rows).unionByName(hot(hot_rows))


def _range_partition(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> Staged:
    """Range-partition and sort the rows, adding the partition id ``_range`` and a consecutive ``_position`` in it."""
    sort_columns = [_sort_column(sort_spec) for sort_spec in (*keys, *order)]
    # The tie-breaker lets a long run of equal rows span partitions. Neither it nor the sampled range boundaries are
    # deterministic across retries, so both are staged before anything depends on them.
    staged = stage(rows.withColumn("_tie", F.monotonically_increasing_id()))
    return stage(
        staged.frame.repartitionByRange(
            _range_count(staged), *sort_columns, F.col("_tie")
        )
        .sortWithinPartitions(*sort_columns)
        .selectExpr(
            *rows.columns,
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _position",
        )
    )


def _range_count(rows: Staged) -> int:
    spark = rows.frame.sparkSession
    return max(parallelism(spark), -(-rows.rows // task_rows(spark)))


def _scan_ranges(
    partitioned: Staged, keys: Sequence[str], columns: Mapping[str, RunningAggregate]
) -> DataFrame:
    ranges = partitioned.frame
    range_keys = [*keys, "_range"]
    across_ranges = window(keys, ["_range"])
    within_range = window(range_keys, ["_position"])
    totals = aggregate_by(
        ranges,
        range_keys,
        **{name: agg.total("_position") for name, agg in columns.items()},
    )
    preceding_totals = totals.selectExpr(
        *range_keys,
        *(
            f"{RunningAggregate(agg.function, name).before(across_ranges)} AS _carried_{name}"
            for name, agg in columns.items()
        ),
    )
    partial_aggs = ranges.repartitionById(
        _range_count(partitioned), "_range"
    ).selectExpr(
        "*", *(f"{agg.before(within_range)} AS {name}" for name, agg in columns.items())
    )
    return null_safe_join(
        partial_aggs, lookup(preceding_totals), range_keys
    ).selectExpr(
        *ranges.drop("_range", "_position").columns,
        *(
            f"{agg.combine(f'_carried_{name}', name)} AS {name}"
            for name, agg in columns.items()
        ),
    )


def _rank_ranges(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ranks as position plus a per-range offset, avoiding the second shuffle of :func:`_scan_ranges`."""
    range_keys = [*keys, "_range"]
    preceding_count = RunningAggregate("sum", "_size").before(window(keys, ["_range"]))
    sizes = aggregate_by(ranges, range_keys, _size="count(1)", _first="min(_position)")
    offsets = lookup(
        sizes.selectExpr(*range_keys, f"{preceding_count} + 1 - _first AS _offset")
    )
    return null_safe_join(ranges, offsets, range_keys).selectExpr(
        "* EXCEPT (_range, _position, _offset)", "_position + _offset AS rank"
    )


def _sort_column(sort_spec: str) -> Column:
    name, _, direction = sort_spec.partition(" ")
    return {"": F.asc, "DESC": F.desc, "NULLS LAST": F.asc_nulls_last}[direction](name)
