"""Nearest-neighbour search over daily snapshots of aircraft positions.

Aircraft are shuffled once by day, and each day is searched with a sweep in a single task. Days that are too large for
one task, or where the sweep would compare too many pairs, fall back to a distributed grid search.

Density grows with traffic, so a fixed search radius does not scale. Each query aircraft (``seeker``) derives its own
radius from its neighbours on a space-filling curve, then checks the surrounding grid cells of that size. While those
hold too many aircraft, the search moves to finer levels: one sample per cell tightens the best distance so far, and a
cell is pruned if it contains only the query's own flight or if its bounding box lies beyond that distance.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyarc.airspace.positions import interpolate_positions, with_ticks
from skyarc.airspace.sweep import SHORTLIST_SCHEMA, build_shortlists
from skyarc.functions import sphere, times
from skyarc.functions.sphere import ROW_POINT, POINT_COLUMNS, Vector
from skyarc.operators.ordered import top_k_per_group, window
from skyarc.operators.relational import union_by_name, aggregate_by
from skyarc.plans.limits import parallelism, repartition_across_cores, task_rows
from skyarc.plans.staging import Staged, lookup, stage

# Aircraft with the same owner key cannot be neighbours. A segment without a flight id gets its own key.
_OWNER_KEY = (
    "struct(flight_id IS NULL AS anonymous, coalesce(flight_id, segment_id) AS id)"
)
# Chord lengths are padded to allow for spheroid distortion and for candidates that round to the same metre.
_MAX_DISTORTION = sphere.MAX_METRES_PER_RADIAN / sphere.MIN_METRES_PER_RADIAN
_CHORD_TOLERANCE = 2 / sphere.MIN_METRES_PER_RADIAN
_CURVE_BITS = 21
# Each level divides the cell width by four. Cells at the finest level are a fraction of a micrometre wide.
_MAX_LEVEL = 24
# Scan a cell once it is this small, and scan all cells once queries average at most this many candidates.
_SMALL_CELL_SIZE = 32
_CANDIDATES_PER_QUERY = 128
_OTHER = Vector.at("other_")
_INDEX = Vector.at("index_")
_QUERY_COLUMNS = ["seeker", "owner", *POINT_COLUMNS, "best"]


def find_nearest_neighbours(
    segments: DataFrame, airports: DataFrame, time_of_day: int = 12 * times.HOUR
) -> DataFrame:
    """For each segment airborne at the given UTC time of day, find the nearest segment of another flight, if any.

    Distances are rounded to metres before comparison, and ties are broken by the smallest ``segment_id``.
    """
    day = times.utc_day("timestamp_micros(unix_micros(takeoff_time) + elapsed)")
    airborne = interpolate_positions(
        with_ticks(segments, times.DAY, time_of_day), airports, times.DAY
    )
    snapshots = stage(
        airborne.selectExpr(
            f"{day} AS day", "segment_id", f"{_OWNER_KEY} AS owner", *POINT_COLUMNS
        )
    )
    sweep_results = stage(_find_neighbours_by_sweep(snapshots))
    if sweep_results.rows == snapshots.rows:
        return sweep_results.frame
    remaining_snapshots = snapshots.frame.join(
        lookup(sweep_results.frame.select("day").distinct()), "day", "left_anti"
    )
    return sweep_results.frame.unionByName(
        _find_neighbours_by_grid(remaining_snapshots)
    )


def _find_neighbours_by_sweep(snapshots: Staged) -> DataFrame:
    """Find nearest neighbours for the days that can be swept in a single task."""
    spark = snapshots.frame.sparkSession
    aircraft = snapshots.frame.select("day", "segment_id", "owner.*", *POINT_COLUMNS)
    max_rows = task_rows(spark)
    if snapshots.rows > max_rows:
        oversized_days = aggregate_by(aircraft, ["day"], size="count(1)").filter(
            f"size > {max_rows}"
        )
        aircraft = aircraft.join(lookup(oversized_days), "day", "left_anti")

    def sweep_day(snapshot: pa.Table) -> pa.Table:
        return build_shortlists(snapshot, _MAX_DISTORTION, _CHORD_TOLERANCE)

    grouped_by_day = aircraft.repartition(
        max(parallelism(spark), snapshots.rows // max_rows), "day"
    ).groupBy("day")
    angle_struct = f"struct({ROW_POINT.angle_to(Vector.at('other.'))} AS angle, other.z AS z, other.segment_id AS id)"
    candidate = f"struct({sphere.round_half_even(sphere.andoyer_distance('seen.angle', 'z', 'seen.z'))}, seen.id)"
    nearest = f"array_min(transform(transform(shortlist, other -> {angle_struct}), seen -> {candidate}))"
    return (
        grouped_by_day.applyInArrow(sweep_day, SHORTLIST_SCHEMA)
        .selectExpr(
            "day",
            "segment_id",
            f"inline(array({nearest})) AS (distance_m, nearest_segment_id)",
        )
        .select("day", "segment_id", "nearest_segment_id", "distance_m")
    )


def _find_neighbours_by_grid(snapshots: DataFrame) -> DataFrame:
    """Find nearest neighbours with a distributed grid search, for snapshots of any size or spatial distribution."""
    # Deduplicate by position, day and owner: duplicates share a result, and only the smallest id can be a neighbour.
    dedup_keys = [*POINT_COLUMNS, "day", "owner"]
    deduplicated = aggregate_by(snapshots, dedup_keys, segment_id="min(segment_id)")
    aircraft = repartition_across_cores(_with_search_radius(deduplicated), "segment_id")
    aircraft = stage(
        aircraft.selectExpr("*", "monotonically_increasing_id() AS seeker"),
        levels="collect_set(level)",
    )
    neighbours = aircraft.frame.join(
        aircraft.lookup_of(_search_grid(aircraft)), "seeker"
    ).select(*dedup_keys, "best")
    return snapshots.join(
        aircraft.lookup_of(neighbours), dedup_keys, "left"
    ).selectExpr(
        "day", "segment_id", "best.other_id AS nearest_segment_id", "best.distance_m"
    )


def _search_grid(aircraft: Staged) -> DataFrame:
    """Return the nearest neighbour and its distance as ``best`` for each query aircraft that has one."""
    # Keep two owners per position, so at least one differs from the query's owner.
    targets = top_k_per_group(
        aircraft.frame, [*POINT_COLUMNS, "day"], ["segment_id"], 2
    ).selectExpr(
        "day",
        "owner AS other_owner",
        "segment_id AS other_id",
        *ROW_POINT.named("other_"),
    )
    targets = stage(repartition_across_cores(targets, "other_id")).frame
    max_distance_m = (
        f"bigint(2 * asin(least(reach / 2, 1)) * {sphere.MAX_METRES_PER_RADIAN}D) + 1"
    )
    queries = aircraft.frame.selectExpr(
        "*", f"struct({max_distance_m} AS distance_m, bigint(NULL) AS other_id) AS best"
    )
    query_cells = _get_cells_in_radius(queries)
    indexed_targets = _index_by_cell(targets, aircraft.observed["levels"])
    # Most cells are outside every search radius. If pruning them here needs a shuffle, leave it to the next join.
    required_cells = stage(query_cells.select("cell").distinct())
    if required_cells.is_small:
        indexed_targets = indexed_targets.join(
            required_cells.lookup, "cell", "left_semi"
        )
    candidate_cells = query_cells.join(_summarise_cells(indexed_targets), "cell")

    max_candidates = _CANDIDATES_PER_QUERY * max(
        aircraft.rows, task_rows(queries.sparkSession)
    )
    results = []
    while True:
        cell_bounds = stage(
            _with_distance_bounds(candidate_cells),
            work="sum(IF(large, size, 0))",
            next="collect_set(IF(large, level + 1, NULL))",
        )
        best_per_query = aggregate_by(cell_bounds.frame, ["seeker"], best="min(best)")
        queries = stage(
            aircraft.frame.join(aircraft.lookup_of(best_per_query), "seeker").select(
                _QUERY_COLUMNS
            )
        )
        active_cells = (
            cell_bounds.frame.drop("best")
            .join(queries.lookup, "seeker")
            .filter("at_best < best")
        )
        can_scan_all = (cell_bounds.observed["work"] or 0) <= max_candidates
        results += [
            queries.frame.select("seeker", "best"),
            _scan_visited_cells(
                active_cells if can_scan_all else active_cells.filter("NOT large"),
                indexed_targets,
            ),
        ]
        if can_scan_all:
            return aggregate_by(
                union_by_name(results).filter("best.other_id IS NOT NULL"),
                ["seeker"],
                best="min(best)",
            )
        indexed_targets = _index_by_cell(targets, cell_bounds.observed["next"])
        cells_to_split = active_cells.filter("large").selectExpr(
            *_QUERY_COLUMNS, "cell AS parent"
        )
        candidate_cells = repartition_across_cores(cells_to_split, "seeker").join(
            lookup(_summarise_cells(indexed_targets)), "parent"
        )


def _index_by_cell(targets: DataFrame, levels: Iterable[int]) -> DataFrame:
    """Explode targets into one row per level, adding the ``cell`` key and its ``parent`` key on the level above."""
    return targets.withColumn(
        "level", F.explode(F.lit(list(levels)).cast("array<int>"))
    ).selectExpr(
        "*",
        f"{_cell_key(_index(axis) for axis in _OTHER)} AS cell",
        f"{_cell_key((f'shiftright({_index(axis)}, 2)' for axis in _OTHER), 'level - 1')} AS parent",
    )


def _summarise_cells(indexed_targets: DataFrame) -> DataFrame:
    """Compute each cell's ``size``, bounding spherical cap (``centre`` and ``radius``) and three sample aircraft.

    ``first`` has the smallest id. If the cell has several owners, ``lowest`` and ``highest`` belong to different ones.
    """
    sample = f"struct(other_id, other_owner, {', '.join(_OTHER)})"
    midpoint = Vector.at("middle_")
    half_extent = Vector(*(f"((max({axis}) - min({axis})) / 2)" for axis in _OTHER))
    bounding_boxes = aggregate_by(
        indexed_targets,
        ["parent", "cell", "level"],
        size="count(1)",
        first=f"min({sample})",
        lowest=f"min_by({sample}, other_owner)",
        highest=f"max_by({sample}, other_owner)",
        half_diagonal=half_extent.length(),
        **{
            name: f"(min({axis}) + max({axis})) / 2 + 1e-100"
            for name, axis in zip(midpoint, _OTHER)
        },
    )
    chord = f"half_diagonal + abs(1 - {midpoint.length()})"
    centre = midpoint.times(f"1 / {midpoint.length()}").named("centre_")
    return bounding_boxes.selectExpr(
        "*", *centre, f"2 * asin(least(({chord}) / 2, 1)) + 1e-14 AS radius"
    )


def _with_distance_bounds(candidate_cells: DataFrame) -> DataFrame:
    """Prune query-cell pairs by their lower bound ``at_best``, and update ``best`` with one sample from each cell."""
    min_distance_m = sphere.round_half_even(
        sphere.min_distance_to_cap(ROW_POINT, Vector.at("centre_"), "radius")
    )
    eligible_cells = candidate_cells.filter(
        "lowest.other_owner != owner OR highest.other_owner != owner"
    ).selectExpr(
        "*", f"struct({min_distance_m} AS distance_m, first.other_id) AS at_best"
    )
    other_owner_cases = " ".join(
        f"WHEN {name}.other_owner != owner THEN {name}"
        for name in ("first", "lowest", "highest")
    )
    is_large = f"size > {_SMALL_CELL_SIZE} AND level < {_MAX_LEVEL} AS large"
    return (
        sphere.block_filter_pushdown(eligible_cells, "at_best")
        .filter("at_best < best")
        .selectExpr("*", f"inline(array(CASE {other_owner_cases} END))")
        .selectExpr(
            "seeker",
            "cell",
            "level",
            "size",
            is_large,
            "at_best",
            f"least(best, {_candidate_expr()}) AS best",
        )
    )


def _scan_visited_cells(
    candidate_cells: DataFrame, indexed_targets: DataFrame
) -> DataFrame:
    """Return the targets in the candidate cells that improve on each query's current best match."""
    pairs = (
        candidate_cells.select(*_QUERY_COLUMNS, "cell")
        .join(indexed_targets, "cell")
        .filter("owner != other_owner")
    )
    candidates = sphere.block_filter_pushdown(
        pairs.selectExpr("seeker", "best", f"{_candidate_expr()} AS candidate"),
        "candidate",
    )
    return candidates.filter("candidate < best").selectExpr(
        "seeker", "candidate AS best"
    )


def _candidate_expr() -> str:
    return f"struct({sphere.round_half_even(sphere.distance(ROW_POINT, _OTHER))} AS distance_m, other_id)"


def _with_search_radius(snapshots: DataFrame) -> DataFrame:
    """Add ``reach``, an upper bound on the chord distance to the nearest neighbour, and the matching grid ``level``.

    Any aircraft with a different owner gives a valid bound, so the Z-order curve can be range-partitioned anywhere.
    """
    quantised_coords = [
        f"bigint(({axis} + 1) * {2 ** (_CURVE_BITS - 1) - 1}) AS step_{axis}"
        for axis in POINT_COLUMNS
    ]
    # Parsing a binary string as octal spaces its bits three positions apart for interleaving.
    z_order = " + ".join(
        f"{2**k} * bigint(conv(bin(step_{axis}), 8, 10))"
        for k, axis in enumerate(POINT_COLUMNS)
    )
    df = (
        snapshots.selectExpr("*", *quantised_coords)
        .selectExpr(*snapshots.columns, f"{z_order} AS curve")
        .repartitionByRange(
            parallelism(snapshots.sparkSession), "day", "curve", "segment_id"
        )
        .selectExpr("*", "spark_partition_id() AS part")
    )
    chords = []
    for name, order in (
        ("before", ["curve", "segment_id"]),
        ("after", ["curve DESC", "segment_id DESC"]),
    ):
        curve_window = window(["part", "day"], order)
        df = df.selectExpr(
            "*",
            f"IF(lag(owner) OVER ({curve_window}) != owner, lag(struct(x, y, z)) OVER ({curve_window}), NULL) AS change",
        ).selectExpr(
            "* EXCEPT (change)",
            f"last(change, true) OVER ({curve_window} ROWS UNBOUNDED PRECEDING) AS {name}",
        )
        chords.append(ROW_POINT.minus(Vector.at(f"{name}.")).length())
    search_radius = (
        f"least({', '.join(chords)}, 2) * {_MAX_DISTORTION}D + {_CHORD_TOLERANCE}"
    )
    return df.selectExpr(*snapshots.columns, f"{search_radius} AS reach").selectExpr(
        "*", "int(floor(-log(4, reach))) AS level"
    )


def _get_cells_in_radius(queries: DataFrame) -> DataFrame:
    for axis, index_col in zip(POINT_COLUMNS, _INDEX):
        index_range = (
            f"sequence({_index(f'{axis} - reach')}, {_index(f'{axis} + reach')})"
        )
        queries = queries.withColumn(index_col, F.explode(F.expr(index_range)))
    return queries.selectExpr(*_QUERY_COLUMNS, f"{_cell_key(_INDEX)} AS cell")


def _index(coordinate: str) -> str:
    return f"floor(({coordinate}) * pow(4, level))"


def _cell_key(indices: Iterable[str], level: str = "level") -> str:
    """Build a cell's join key. Hash collisions within a day only add candidates, which are filtered out by distance."""
    return f"struct(day, xxhash64({level}, {', '.join(indices)}) AS place)"
