"""Detect conflicts: aircraft that pass the same route crossing within a short time of each other."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, GroupedData

from skyarc.airspace.crossings import find_crossing_route_pairs
from skyarc.airspace.passing import CLOSE_PASSAGES_SCHEMA, count_close_passages
from skyarc.functions import sphere, times
from skyarc.functions.sphere import END, ROW_POINT, PATH_COLUMNS, POINT_COLUMNS, START
from skyarc.operators.relational import aggregate_by
from skyarc.operators.route_sets import numbered_routes, with_route_number
from skyarc.plans.branches import run_concurrently
from skyarc.plans.limits import parallelism, task_rows
from skyarc.plans.staging import Staged, lookup, stage
from skyarc.schemas import ROUTE

_TASKS_PER_CORE = 8


def find_crossing_conflicts(
    segments: DataFrame,
    airports: DataFrame,
    gap_micros: int = 15 * times.MINUTE,
    clearance_km: float = 50,
) -> DataFrame:
    """Count the segment pairs that pass each crossing less than ``gap_micros`` apart.

    Crossings within ``clearance_km`` of any of their four airports are excluded.

    Runs and crossings are cogrouped into tiles of bounded size. Passage times are computed within each tile and pairs
    are only counted, so shuffle size scales with the number of segments, regardless of how many crossings each passes.
    """
    routes = numbered_routes(segments, airports)
    runs, crossings = run_concurrently(
        segments.sparkSession,
        lambda: stage(_runs(with_route_number(segments, routes))),
        lambda: stage(_find_en_route_crossings(routes, clearance_km)),
    )
    conflicts = _aggregate_conflicts(runs.frame, crossings.frame, gap_micros).join(
        crossings.frame, "crossing"
    )
    least_gap_s = sphere.round_half_even(f"least_gap / {times.SECOND}")
    return conflicts.selectExpr(
        *ROUTE, "other_a", "other_b", "conflicts", f"{least_gap_s} AS least_gap_s"
    )


def _runs(segments: DataFrame) -> DataFrame:
    """Deduplicate segments into runs (a route and the times at its endpoints), with the row count in ``copies``."""
    departs_from_a = "takeoff_location = airport_a"
    endpoint_times = [
        f"unix_micros(IF({departs_from_a}, takeoff_time, landing_time)) AS at_a",
        f"unix_micros(IF({departs_from_a}, landing_time, takeoff_time)) AS at_b",
    ]
    return aggregate_by(
        segments, ["route", *endpoint_times], copies="count(1)"
    ).dropna()


def _find_en_route_crossings(routes: Staged, clearance_km: float) -> DataFrame:
    """Return route crossings away from their airports, each with an id and its fractional position along both paths."""
    pairs = find_crossing_route_pairs(routes.frame, "route", "segments")
    for prefix in ("", "other_"):
        with_clearance = pairs.join(
            routes.lookup.selectExpr(f"route AS {prefix}route", *PATH_COLUMNS),
            f"{prefix}route",
        ).selectExpr(
            *pairs.columns,
            f"try_divide({sphere.angle_along(ROW_POINT)}, arc) AS {prefix}share",
            f"least({sphere.distance(ROW_POINT, START)}, {sphere.distance(ROW_POINT, END)}) AS clearance",
        )
        pairs = (
            sphere.block_filter_pushdown(with_clearance, "clearance")
            .filter(f"clearance > {clearance_km * 1000}")
            .drop("clearance")
        )
    return pairs.drop(*POINT_COLUMNS).selectExpr(
        "*", "monotonically_increasing_id() AS crossing"
    )


def _aggregate_conflicts(
    runs: DataFrame, crossings: DataFrame, gap_micros: int
) -> DataFrame:
    """Return ``conflicts`` and ``least_gap`` for each crossing with passages less than ``gap_micros`` apart.

    Work is partitioned into tiles by time period and sector. A sector holds the crossings between two route buckets.
    """
    spark = runs.sparkSession
    crossings = crossings.filter(f"{gap_micros} > 0")
    num_buckets = max(math.ceil(math.sqrt(crossings.count() / task_rows(spark))), 1)
    num_sectors = num_buckets * num_buckets
    splits = _compute_period_boundaries(
        runs,
        max(
            runs.count() / task_rows(spark),
            spark.sparkContext.defaultParallelism / num_sectors,
        ),
    )
    bounds = [-(2**63), *(split * times.SECOND for split in splits), 2**63]

    sector_crossings = _order_routes_by_traffic(crossings).selectExpr(
        "*",
        f"pmod(hash(busy), {num_buckets}) * {num_buckets} + pmod(hash(quiet), {num_buckets}) AS sector",
    )
    route_sectors = lookup(
        sector_crossings.selectExpr(
            "explode(array(busy, quiet)) AS route", "sector"
        ).distinct()
    )
    num_partitions = min(
        num_sectors * (len(splits) + 1), _TASKS_PER_CORE * parallelism(spark)
    )

    def group_by_tile(df: DataFrame) -> GroupedData:
        with_tile = df.selectExpr(
            "* EXCEPT (period, sector)", f"period * {num_sectors} + sector AS tile"
        )
        return with_tile.repartitionById(num_partitions, "tile").groupBy("tile")

    def count_tile_conflicts(
        key: tuple[pa.Scalar, ...], tile_runs: pa.Table, tile_crossings: pa.Table
    ) -> pa.Table:
        period = key[0].as_py() // num_sectors
        return count_close_passages(
            tile_runs,
            tile_crossings,
            bounds[period],
            bounds[period + 1] - 1,
            gap_micros,
        )

    grouped_runs = group_by_tile(
        _explode_periods(runs, splits, gap_micros).join(route_sectors, "route")
    )
    grouped_crossings = group_by_tile(
        sector_crossings.selectExpr(
            "*", f"explode(sequence(0, {len(splits)})) AS period"
        )
    )
    tile_conflicts = grouped_runs.cogroup(grouped_crossings).applyInArrow(
        count_tile_conflicts, CLOSE_PASSAGES_SCHEMA
    )
    return aggregate_by(
        tile_conflicts,
        ["crossing"],
        conflicts="sum(conflicts)",
        least_gap="min(least_gap)",
    )


def _order_routes_by_traffic(crossings: DataFrame) -> DataFrame:
    """Label each crossing's routes and their path fractions as ``busy`` or ``quiet`` by segment count."""
    side_conditions = {
        "busy": "segments > other_segments",
        "quiet": "segments <= other_segments",
    }
    return crossings.selectExpr(
        "crossing",
        *(
            f"IF({is_first}, route, other_route) AS {side}"
            for side, is_first in side_conditions.items()
        ),
        *(
            f"IF({is_first}, share, other_share) AS {side}_share"
            for side, is_first in side_conditions.items()
        ),
    )


def _compute_period_boundaries(runs: DataFrame, target_periods: float) -> list[int]:
    """Return the boundaries, in epoch seconds, that split the runs into periods with roughly equal row counts."""
    num_periods = math.ceil(target_periods)
    seconds = runs.selectExpr(f"at_a div {times.SECOND} AS second")
    splits = seconds.approxQuantile(
        "second", [k / num_periods for k in range(num_periods)], 0.05 / num_periods
    )[1:]
    return sorted(set(map(int, splits)))


def _explode_periods(runs: DataFrame, splits: list[int], gap_micros: int) -> DataFrame:
    """Explode each run into one row per ``period`` that overlaps its flight time padded by ``gap_micros``."""
    if not splits:
        return runs.selectExpr("*", "0 AS period")
    bounds = {
        "since": f"least(at_a, at_b) - {gap_micros}",
        "until": f"greatest(at_a, at_b) + {gap_micros}",
    }
    with_bounds = runs.selectExpr(
        "*",
        *(
            f"{times.floor_div(expr, times.SECOND)} AS {name}"
            for name, expr in bounds.items()
        ),
    )
    bucketizer = Bucketizer(
        splitsArray=[[-math.inf, *splits, math.inf]] * 2,
        inputCols=list(bounds),
        outputCols=["first", "last"],
    )
    return bucketizer.transform(with_bounds).selectExpr(
        *runs.columns, "explode(sequence(int(first), int(last))) AS period"
    )
