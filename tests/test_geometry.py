"""Tests for the geodesic joins against known cases and a brute-force comparison of all pairs."""

import numpy as np
import pytest

from skyarc.operators.distance_join import WHOLE_EARTH_M, PointIndex, paths_near_points
from skyarc.operators.places import planned_paths, select_with_position
from skyarc.operators.touch_join import PathIndex
from tests.support import geometry

PATH_SCHEMA = "takeoff_latitude DOUBLE, takeoff_longitude DOUBLE, landing_latitude DOUBLE, landing_longitude DOUBLE"

# Coordinates are in (latitude, longitude) order.
DISTANCE_CASES = {
    "beside the path": ((0, 0, 0, 10), (1, 5), 110_573),
    "past its end": ((0, 0, 0, 10), (0, 11), 111_319),
    "from a path that is a point": ((0, 0, 0, 0), (0, 1), 111_319),
    "across the antimeridian": ((0, 170, 0, -170), (1, 180), 110_573),
    "over the pole": ((80, 0, 80, 180), (90, 0), 0),
    "under the bulge of a great circle": ((60, -60, 60, 60), (60, 0), 1_549_854),
    "on the path's axis": ((0, 0, 0, 10), (90, 0), 10_001_959),
    "with wrapped coordinates": ((0, 360, 0, -350), (179, 185), 110_573),
}
INTERSECTION_CASES = {
    "crossing": ((0, -5, 0, 5), (-5, 0, 5, 0), True),
    "circles meeting on the far side": ((0, -5, 0, 5), (-5, 180, 5, 180), False),
    "overlapping": ((0, 0, 0, 10), (0, 5, 0, 15), True),
    "one within the other": ((0, 0, 0, 10), (0, 4, 0, 6), True),
    "in line but apart": ((0, 0, 0, 10), (0, 11, 0, 15), False),
    "0.4 m apart": ((0, 0, 0, 10), (0.000004, 5, 1, 5), True),
    "0.7 m apart": ((0, 0, 0, 10), (0.000006, 5, 1, 5), False),
    "two points on one spot": ((12, 180, 12, 180), (12, -180, 12, -180), True),
    "one with antipodal ends": ((0, 0, 0, 180), (0, 0, 1, 1), False),
}


def make_paths_df(spark, key_col: str, path_coords):
    rows = [(index, *map(float, coords)) for index, coords in enumerate(path_coords)]
    return planned_paths(
        spark.createDataFrame(rows, f"{key_col} INT, {PATH_SCHEMA}"), [key_col]
    )


def make_points_df(spark, point_coords):
    rows = [(index, *map(float, coords)) for index, coords in enumerate(point_coords)]
    return select_with_position(
        spark.createDataFrame(rows, "point INT, latitude DOUBLE, longitude DOUBLE"),
        ["point"],
    )


def to_unit_vectors(point_coords) -> np.ndarray:
    return np.array([geometry.to_unit_vector(*coords) for coords in point_coords])


@pytest.fixture(scope="module")
def scattered():
    """Generate random paths of varying length worldwide, plus points near their starts and at random locations."""
    rng = np.random.default_rng(0)
    starts = rng.uniform((-90, -180), (90, 180), (300, 2))
    ends = starts + rng.normal(size=(300, 2)) * rng.choice(
        [0, 0.01, 3, 30, 300], (300, 1)
    )
    points = np.concatenate(
        [
            starts + rng.normal(size=(300, 2)),
            rng.uniform((-90, -180), (90, 180), (1500, 2)),
        ]
    )
    return np.hstack([starts, ends]), points


def test_distances_match_known_cases(spark):
    paths, points, expected = zip(*DISTANCE_CASES.values())
    pairs_df = PointIndex(make_points_df(spark, points)).near_paths(
        make_paths_df(spark, "path", paths), WHOLE_EARTH_M
    )
    actual = [
        row.distance for row in pairs_df.where("path = point").orderBy("path").collect()
    ]
    assert dict(zip(DISTANCE_CASES, actual)) == pytest.approx(
        dict(zip(DISTANCE_CASES, expected)), abs=1
    )


def test_intersections_match_known_cases(spark):
    paths, other_paths, expected = zip(*INTERSECTION_CASES.values())
    pairs_df = PathIndex(make_paths_df(spark, "other", other_paths + paths)).touching(
        make_paths_df(spark, "path", paths + other_paths)
    )
    intersecting_ids = {row.path for row in pairs_df.where("path = other").collect()}
    assert [
        path_id in intersecting_ids for path_id in range(2 * len(INTERSECTION_CASES))
    ] == [*expected, *expected]


@pytest.mark.parametrize("side", ["path", "point"])
def test_distance_join_returns_each_pair_within_radius_exactly_once(
    spark, scattered, side
):
    path_coords, point_coords = scattered
    paths_df = make_paths_df(spark, "path", path_coords)
    points_df = make_points_df(spark, point_coords)
    radius_expr = f"2e4 * pow(1.2, {side} % 40)"
    pairs_df = (
        PointIndex(points_df).near_paths(paths_df, radius_expr)
        if side == "path"
        else paths_near_points(paths_df, points_df, radius_expr)
    )

    distances_m = geometry.point_to_path_distance(
        to_unit_vectors(point_coords),
        to_unit_vectors(path_coords[:, :2])[:, None],
        to_unit_vectors(path_coords[:, 2:])[:, None],
    )
    ids_by_side = dict(zip(("path", "point"), np.indices(distances_m.shape)))
    within_radius = distances_m < 2e4 * 1.2 ** (ids_by_side[side] % 40)
    actual = pairs_df.orderBy("path", "point").toPandas()
    np.testing.assert_array_equal(actual[["path", "point"]], np.argwhere(within_radius))
    np.testing.assert_allclose(actual.distance, distances_m[within_radius], atol=1e-3)


def test_intersection_join_returns_each_intersecting_pair_exactly_once(
    spark, scattered
):
    path_coords, _ = scattered
    pairs_df = (
        PathIndex(make_paths_df(spark, "other", path_coords))
        .touching(make_paths_df(spark, "path", path_coords))
        .orderBy("path", "other")
    )
    a = to_unit_vectors(path_coords[:, :2])
    b = to_unit_vectors(path_coords[:, 2:])
    expected = np.argwhere(geometry.paths_intersect(a[:, None], b[:, None], a, b))
    np.testing.assert_array_equal(pairs_df.toPandas()[["path", "other"]], expected)
