"""Tests for airspace jobs whose expected results cannot be expressed in SQL."""

import numpy as np
import pytest

from skyarc import schemas
from skyarc.airspace import jobs, positions
from skyarc.airspace.corridors import discover_corridors
from tests.support.work import get_plan_metrics


def test_discover_corridors_groups_parallel_routes_but_not_crossing_routes(spark):
    # Eight routes run west to east near the equator, eight cross them south to north, and two are outliers.
    airport_coords = {"LONE": (40.0, 100.0), "SOLO": (45.0, 140.0)}
    for k in range(8):
        airport_coords |= {
            f"W{k}": (0.4 + k / 50, -20.0),
            f"E{k}": (0.4 + k / 50, 20.0),
        }
        airport_coords |= {
            f"S{k}": (-10.0, 0.2 + k / 50),
            f"N{k}": (10.0, 0.2 + k / 50),
        }
    routes = [
        ("LONE", "SOLO"),
        ("W0", "N0"),
        *((f"{a}{k}", f"{b}{k}") for k in range(8) for a, b in ("WE", "EW", "SN")),
    ]
    airports_df = spark.createDataFrame(
        [(code, None, None, *coords) for code, coords in airport_coords.items()],
        schemas.AIRPORTS,
    )
    segments_df = spark.createDataFrame(routes, schemas.LINK).selectExpr(
        "*", "timestamp_seconds(0) AS takeoff_time"
    )

    short, long = (
        discover_corridors(segments_df, airports_df).orderBy("length_km").collect()
    )

    assert (short.routes, short.segments, long.routes, long.segments) == (8, 8, 8, 16)
    assert short.length_km == pytest.approx(1900, abs=250)
    assert long.length_km == pytest.approx(4150, abs=250)
    assert sorted([long.start_longitude, long.end_longitude]) == pytest.approx(
        [-18.5, 18.5], abs=1
    )


def make_crossing_flights(
    spark, routes: int, flights: int, every_s: int, flying_s: int
):
    """Build segment and airport DataFrames for routes with midpoints at 0 N, 0 E. Route k is delayed by k seconds."""
    airport_rows = [
        (f"{prefix}{k}", None, None, sign * (2.0 * k - 5), sign * 10.0)
        for k in range(routes)
        for prefix, sign in (("A", -1), ("B", 1))
    ]
    takeoff_expr = f"id div {routes} * {every_s} + id % {routes}"
    segments_df = spark.range(routes * flights).selectExpr(
        "id AS segment_id",
        "id AS flight_id",
        f"'A' || (id % {routes}) AS takeoff_location",
        f"'B' || (id % {routes}) AS landing_location",
        f"timestamp_seconds({takeoff_expr}) AS takeoff_time",
        f"timestamp_seconds({takeoff_expr} + {flying_s}) AS landing_time",
    )
    return segments_df, spark.createDataFrame(airport_rows, schemas.AIRPORTS)


def test_density_grid_does_not_aggregate_per_track_and_cell(spark):
    grid_df = positions.build_density_grid(
        *make_crossing_flights(spark, routes=1, flights=900, every_s=1, flying_s=36_000)
    )

    cells = grid_df.collect()

    assert sum(cell.positions for cell in cells) == 900 * 40
    assert (
        max(cell.segments for cell in cells)
        == 900
        < max(cell.positions for cell in cells)
    )
    assert max(get_plan_metrics(grid_df, "HashAggregate", "numOutputRows")) <= 900
