"""Spatial joins between touching paths, and path-to-path distances.

The non-geometry columns of each side identify its rows, and their names must differ between the sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyarc.functions import sphere
from skyarc.functions.sphere import (
    END,
    ROW_POINT,
    PATH_COLUMNS,
    POINT_COLUMNS,
    POLE,
    START,
    Vector,
)
from skyarc.operators import grid
from skyarc.operators.relational import blocked_cross_join, aggregate_by
from skyarc.plans.limits import repartition_across_cores
from skyarc.plans.staging import stage

# Paths touch at this distance or less.
TOUCH_M = 0.5

_TOUCH_RADIANS = 2 * TOUCH_M / sphere.MIN_METRES_PER_RADIAN
_OTHER_PATH = {name: f"other_{name}" for name in PATH_COLUMNS}
_OTHER_START, _OTHER_END, _OTHER_POLE = (
    Vector.at(f"other_{part}_") for part in ("start", "end", "pole")
)


class PathIndex:
    """A spatial index of paths by the grid cells they pass through. Index the smaller side of a join."""

    def __init__(self, paths: DataFrame):
        self._keys = sphere.get_payload_columns(paths)
        self._cells = stage(
            _covered_cells(paths).withColumnsRenamed(
                {**_OTHER_PATH, "_cell": "_other_cell"}
            )
        )

    def touching(self, paths: DataFrame, predicate: str = "true") -> DataFrame:
        """Return one row per path and indexed path that touch, with a contact point ``x, y, z``.

        ``predicate`` filters the candidate pairs before distances are computed.
        """
        keys = [*sphere.get_payload_columns(paths), *self._keys]
        conditions = [
            "_cell = _other_cell",
            f"({predicate})",
            _reaches_circle(START, END, _OTHER_POLE),
            _reaches_circle(_OTHER_START, _OTHER_END, POLE),
        ]
        candidates = _covered_cells(paths).join(
            self._cells.lookup, F.expr(" AND ".join(conditions))
        )
        # Two paths may share many cells, so evaluate each contact point only in the cell that contains it.
        contacts = _contact_points(candidates, [*keys, "_cell"]).filter(
            f"{grid.cell(ROW_POINT, grid.FINEST_LEVEL)} = _cell"
        )
        touches = sphere.with_closest_approach(contacts).filter(
            f"distance <= {TOUCH_M}"
        )
        return aggregate_by(
            touches,
            keys,
            **{axis: f"min_by({axis}, _contact)" for axis in POINT_COLUMNS},
        )


def path_distances(paths: DataFrame, other_paths: DataFrame) -> DataFrame:
    """Compute the minimum ``distance`` for every pair of rows from ``paths`` and ``other_paths``."""
    keys = [
        *sphere.get_payload_columns(paths),
        *sphere.get_payload_columns(other_paths),
    ]
    pairs = blocked_cross_join(paths, other_paths.withColumnsRenamed(_OTHER_PATH))
    distances = sphere.with_closest_approach(_contact_points(pairs, keys))
    return aggregate_by(
        distances, keys, distance="min(struct(angle, distance)).distance"
    )


def _covered_cells(paths: DataFrame) -> DataFrame:
    """Return one row per path and finest-level ``_cell`` that it enters or passes within the touch tolerance."""
    cell_side = 4 / 2**grid.FINEST_LEVEL
    step = cell_side / 2
    # A sub-arc extends beyond the bounding box of its endpoints by less than step**2 / 8.
    margin = step**2 / 8 + _TOUCH_RADIANS
    cells = (
        repartition_across_cores(paths, *sphere.get_payload_columns(paths))
        .selectExpr("*", f"explode(sequence(0, int(arc / {step}D))) AS _piece")
        .selectExpr(
            "*",
            *sphere.point_along(f"_piece * {step}D").named("_from_"),
            *sphere.point_along(f"least((_piece + 1) * {step}D, arc)").named("_to_"),
        )
    )
    for axis in POINT_COLUMNS:
        endpoints = f"_from_{axis}, _to_{axis}"
        low = f"floor((least({endpoints}) - {margin}D) / {cell_side}D)"
        high = f"floor((greatest({endpoints}) + {margin}D) / {cell_side}D)"
        cells = cells.selectExpr(
            "*", f"explode(sequence({low}, {high})) AS _index_{axis}"
        )
    cell_key = grid.cell_key(Vector.at("_index_"), grid.FINEST_LEVEL)
    return cells.selectExpr(*paths.columns, f"{cell_key} AS _cell").distinct()


def _reaches_circle(start: Vector, end: Vector, pole: Vector) -> str:
    """Return SQL testing whether the endpoints straddle a great circle, or either is within touch tolerance of it."""
    signed_distances = f"{start.dot(pole)}, {end.dot(pole)}"
    return f"least({signed_distances}) <= {_TOUCH_RADIANS} AND greatest({signed_distances}) >= -{_TOUCH_RADIANS}"


def _contact_points(pairs: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Expand each pair of paths into the point-to-path candidates for its minimum distance.

    ``_contact`` 0 is the intersection point. Paths that do not cross are closest at an endpoint: 1 and 2 are
    the first path's endpoints against the other path, 3 and 4 the reverse.
    """
    # The paths cross if each one's endpoints straddle the other's great circle, on the same side of the globe.
    orientations = f"_above, _below, -{_OTHER_START.dot(POLE)}, {_OTHER_END.dot(POLE)}"
    intersection = START.times("abs(_below)").plus(END.times("abs(_above)"))

    def is_shared_endpoint(endpoint: Vector) -> str:
        return " OR ".join(
            " AND ".join(map("{} = {}".format, endpoint, other))
            for other in (_OTHER_START, _OTHER_END)
        )

    contact_types = f"""CASE
        WHEN least({orientations}) > {sphere.COINCIDENT_TOLERANCE} OR greatest({orientations}) < -{sphere.COINCIDENT_TOLERANCE} THEN array(0)
        WHEN {is_shared_endpoint(START)} THEN array(1)
        WHEN {is_shared_endpoint(END)} THEN array(2)
        ELSE array(1, 2, 3, 4) END"""
    coords_by_axis = zip(
        intersection.times("_scale"), START, END, _OTHER_START, _OTHER_END
    )
    case_template = "CASE _contact WHEN 0 THEN {} WHEN 1 THEN {} WHEN 2 THEN {} WHEN 3 THEN {} ELSE {} END"
    candidates = (
        pairs.selectExpr(
            "*",
            f"{START.dot(_OTHER_POLE)} AS _above",
            f"-{END.dot(_OTHER_POLE)} AS _below",
        )
        .selectExpr(
            "*",
            f"pow({intersection.dot(intersection)}, -0.5D) AS _scale",
            f"explode({contact_types}) AS _contact",
        )
        .selectExpr(
            *keep_columns,
            "_contact",
            *Vector(
                *(case_template.format(*coords) for coords in coords_by_axis)
            ).named(),
            *(
                f"IF(_contact < 3, {other}, {name}) AS {name}"
                for name, other in _OTHER_PATH.items()
            ),
        )
    )
    return sphere.block_filter_pushdown(candidates, *POINT_COLUMNS)
