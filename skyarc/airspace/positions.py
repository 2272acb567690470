"""Aircraft positions, interpolated along each segment's path at constant angular speed from takeoff to landing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyarc.functions import sphere, times
from skyarc.functions.sphere import HEADING, START, Vector
from skyarc.operators.places import with_airport_path
from skyarc.operators.relational import aggregate_by
from skyarc.plans.limits import repartition_across_cores
from skyarc.schemas import LINK


def with_ticks(segments: DataFrame, interval_micros: int, offset: int = 0) -> DataFrame:
    """Keep segments airborne at a sampling tick, adding duration (``micros``) and time to the first tick (``wait``)."""
    timed = segments.selectExpr(
        "*",
        f"{times.FLYING_MICROS} AS micros",
        f"pmod({offset} - unix_micros(takeoff_time), {interval_micros}) AS wait",
    )
    return timed.filter("wait < micros")


def interpolate_positions(
    segments: DataFrame, airports: DataFrame, interval_micros: int
) -> DataFrame:
    """Explode each :func:`with_ticks` row that has a path into one row per tick, with ``elapsed`` time and position."""
    return (
        with_airport_path(segments, airports, LINK)
        .selectExpr(
            "*", f"explode(sequence(wait, micros - 1, {interval_micros})) AS elapsed"
        )
        .selectExpr("*", "coalesce(arc * (elapsed / micros), 0) AS flown")
        .selectExpr(*segments.columns, "elapsed", *sphere.point_along("flown").named())
    )


def build_density_grid(
    segments: DataFrame, airports: DataFrame, interval_micros: int = 15 * times.MINUTE
) -> DataFrame:
    """Count sampled aircraft ``positions`` and distinct ``segments`` per one-degree grid cell.

    Segments with the same airports, duration and time to the first tick share a track, which is computed only once.
    Each track's cells are deduplicated within its row, so a task only needs aggregation state per grid cell.
    """
    track_keys = [*LINK, "micros", "wait"]
    tracks = repartition_across_cores(
        aggregate_by(
            with_ticks(segments, interval_micros), track_keys, copies="count(1)"
        ),
        *track_keys,
    )
    visits = (
        with_airport_path(tracks, airports, LINK)
        .selectExpr("copies", f"{_cells_at_ticks(interval_micros)} AS cells")
        .selectExpr("*", "array_distinct(cells) AS visited")
        .selectExpr("copies", "cells", "visited", "array_size(cells) AS ticks")
        .selectExpr(
            "copies", "ticks", "posexplode(concat(cells, visited)) AS (place, cell)"
        )
    )
    totals = aggregate_by(
        visits,
        ["cell"],
        positions="sum(IF(place < ticks, copies, 0))",
        segments="sum(IF(place < ticks, 0, copies))",
    )
    return totals.selectExpr(
        "int(cell div 360) - 90 AS cell_latitude",
        "cell % 360 - 180 AS cell_longitude",
        "positions",
        "segments",
    )


def _cells_at_ticks(interval_micros: int) -> str:
    """Build SQL for the track's cell ID at each tick. IDs are row-major, eastwards from 180 W, starting at 90 S."""
    point = Vector.at("point.")
    latitude, longitude = (
        f"int(floor(rint({degrees} * 1e6) / 1e6))"
        for degrees in (point.latitude(), point.longitude())
    )
    angles = f"transform(sequence(wait, micros - 1, {interval_micros}), elapsed -> coalesce(arc * (elapsed / micros), 0))"
    rotations = f"transform({angles}, flown -> struct(cos(flown) AS cosine, sin(flown) AS sine))"
    position = START.times("turn.cosine").plus(HEADING.times("turn.sine"))
    points = f"transform({rotations}, turn -> struct({', '.join(position.named())}))"
    return f"transform({points}, point -> (least({latitude}, 89) + 90) * 360 + pmod({longitude} + 180, 360))"
