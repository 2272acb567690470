"""Great-circle geometry as column arithmetic.

A *point* is a unit vector in the columns ``x, y, z``. A *path* is the shorter arc between two points, held as its
``start`` and ``end``, the ``pole`` of its great circle, its ``heading`` at the start and its ``arc`` in radians.
Vectors need no special case at the poles or the antimeridian. The columns are flat and never null, which keeps
the generated code small enough for the JVM to compile.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame

# The WGS84 spheroid.
EQUATORIAL_RADIUS_M = 6378137
INVERSE_FLATTENING = 298.257223563

# A radian is never shorter, or longer, than this anywhere on the spheroid.
MIN_METRES_PER_RADIAN = 6.3e6
MAX_METRES_PER_RADIAN = 6.41e6

# Angles in radians under which two points count as the same, or as antipodal.
COINCIDENT_TOLERANCE = 1e-12
ANTIPODAL_TOLERANCE = 1e-9

POINT_COLUMNS = ["x", "y", "z"]
PATH_COLUMNS = [
    f"{part}_{axis}"
    for part in ("start", "end", "pole", "heading")
    for axis in POINT_COLUMNS
] + ["arc"]


class Vector(NamedTuple):
    """Three SQL expressions, one per axis."""

    x: str
    y: str
    z: str

    @classmethod
    def at(cls, prefix: str = "") -> Vector:
        """The vector held in the columns ``<prefix>x``, ``<prefix>y`` and ``<prefix>z``."""
        return cls(*(prefix + axis for axis in POINT_COLUMNS))

    def named(self, prefix: str = "") -> list[str]:
        """Select-list items that store this vector under ``prefix``."""
        return [
            f"{value} AS {prefix}{axis}" for value, axis in zip(self, POINT_COLUMNS)
        ]

    def plus(self, other: Vector) -> Vector:
        return Vector(*(f"({a} + {b})" for a, b in zip(self, other)))

    def minus(self, other: Vector) -> Vector:
        return Vector(*(f"({a} - {b})" for a, b in zip(self, other)))

    def times(self, factor: str) -> Vector:
        return Vector(*(f"({a} * ({factor}))" for a in self))

    def dot(self, other: Vector) -> str:
        return "(" + " + ".join(f"{a} * {b}" for a, b in zip(self, other)) + ")"

    def cross(self, other: Vector) -> Vector:
        return Vector(
            *(
                f"({self[i]} * {other[j]} - {self[j]} * {other[i]})"
                for i, j in ((1, 2), (2, 0), (0, 1))
            )
        )

    def length(self) -> str:
        return f"sqrt({self.dot(self)})"

    def angle_to(self, other: Vector) -> str:
        """The angle between two unit vectors, accurate from coincident to antipodal."""
        return f"(2 * atan2({self.minus(other).length()}, {self.plus(other).length()}))"

    def latitude(self) -> str:
        return (
            f"degrees(atan2({self.z}, sqrt({self.x} * {self.x} + {self.y} * {self.y})))"
        )

    def longitude(self) -> str:
        return f"degrees(atan2({self.y}, {self.x}))"


ROW_POINT = Vector.at()
START, END, POLE, HEADING = (
    Vector.at(prefix) for prefix in ("start_", "end_", "pole_", "heading_")
)


def has_position(latitude: str = "latitude", longitude: str = "longitude") -> str:
    """Whether both coordinates are finite numbers; never null."""
    return f"coalesce(abs({latitude}) < double('inf') AND abs({longitude}) < double('inf'), false)"


def unit_vector(latitude: str = "latitude", longitude: str = "longitude") -> Vector:
    """The point at the given degrees, which wrap around the globe. Meaningful only where there is a position."""
    phi, lam = (
        f"radians(coalesce(IF(abs({d}) < 180, {d}, pmod({d}, 360)), 0))"
        for d in (latitude, longitude)
    )
    return Vector(
        f"(cos({phi}) * cos({lam}))", f"(cos({phi}) * sin({lam}))", f"sin({phi})"
    )


def andoyer_distance(angle: str, u: str, v: str) -> str:
    """Andoyer's WGS84 distance between two points ``angle`` apart whose latitudes have the sines ``u`` and ``v``."""
    sine = f"sin({angle} * 0.5D)"
    cosine = f"cos({angle} * 0.5D)"
    h = f"({angle} + 6 * {sine} * {cosine}) / greatest(2 * {sine} * {sine}, 1e-300)"
    g = f"({angle} - 6 * {sine} * {cosine}) / greatest(2 * {cosine} * {cosine}, 1e-12)"
    correction = f"({h} * pow({u} - {v}, 2) + {g} * pow({u} + {v}, 2)) / {4 * INVERSE_FLATTENING}D"
    return f"(IF({angle} < {COINCIDENT_TOLERANCE}, 0, {EQUATORIAL_RADIUS_M}) * abs({angle} - {correction}))"


def distance(p: Vector, q: Vector) -> str:
    """Metres between two points."""
    return andoyer_distance(p.angle_to(q), p.z, q.z)


def min_distance_to_cap(p: Vector, centre: Vector, radius: str) -> str:
    """Metres that no point within ``radius`` radians of ``centre`` comes nearer to ``p`` than.

    As a point moves, Andoyer's correction changes at a bounded rate except near the antipode, and never by 70 km.
    """
    angle = p.angle_to(centre)
    cosine = f"cos(least({angle} + {radius}, pi()) / 2)"
    rate = f"{EQUATORIAL_RADIUS_M / INVERSE_FLATTENING / 2}D * (12 + pi() / {cosine})"
    slack = f"{EQUATORIAL_RADIUS_M} * {radius} + least({rate} * {radius}, 70000)"
    return f"greatest({andoyer_distance(angle, p.z, centre.z)} - ({slack}), 0)"


def path_length(p: Vector, q: Vector) -> str:
    """Metres along the path between two points; null if they are antipodal, since no single path joins them."""
    return f"({distance(p, q)} + IF({p.angle_to(q)} < {math.pi - ANTIPODAL_TOLERANCE}D, 0, NULL))"


def round_half_even(value: str) -> str:
    """The nearest whole number, halves to even."""
    return f"bigint(rint({value}))"


def point_along(angle: str) -> Vector:
    """The point ``angle`` radians from the start of the row's path."""
    return START.times(f"cos({angle})").plus(HEADING.times(f"sin({angle})"))


def angle_along(point: Vector) -> str:
    """Radians from the start of the row's path to the spot on its great circle that is nearest ``point``."""
    return f"atan2({point.dot(HEADING)}, {point.dot(START)})"


def get_payload_columns(rows: DataFrame) -> list[str]:
    """The columns that are neither geometry nor working values, whose names start with an underscore."""
    return [
        name
        for name in rows.columns
        if name not in PATH_COLUMNS
        and name not in POINT_COLUMNS
        and not name.startswith("_")
    ]


def with_path(rows: DataFrame) -> DataFrame:
    """Complete the path between the ``start`` and ``end`` vectors, dropping rows whose ends are antipodal.

    Coincident ends give a path that is a point: its arc, pole and heading are zero.
    """
    normal = Vector.at("_normal_")
    ends = block_filter_pushdown(rows, *START, *END)
    spanned = ends.selectExpr(
        "*",
        f"{START.angle_to(END)} AS _arc",
        *START.cross(END.minus(START)).named("_normal_"),
    )
    return (
        block_filter_pushdown(spanned, "_arc", *normal)
        .filter(f"_arc < {math.pi - ANTIPODAL_TOLERANCE}D")
        .selectExpr(
            "*",
            f"IF(_arc < {COINCIDENT_TOLERANCE}, 0, pow({normal.dot(normal)}, -0.5D)) AS _scale",
        )
        .selectExpr("*", *normal.times("_scale").named("pole_"))
        .selectExpr(
            *rows.columns,
            *POLE,
            *POLE.cross(START).named("heading_"),
            f"IF(_arc < {COINCIDENT_TOLERANCE}, 0, _arc) AS arc",
        )
    )


def with_closest_approach(pairs: DataFrame) -> DataFrame:
    """Measure from each row's point to the closest spot on its path.

    Adds ``along`` (radians from the path's start to that spot, the earliest of equally close ones), ``angle`` and
    ``distance`` (metres).
    """
    to_start = ROW_POINT.minus(START)
    to_end = ROW_POINT.minus(END)
    level = "sqrt(_ahead * _ahead + _abeam * _abeam)"
    end_is_nearer = f"{to_end.dot(to_end)} < {to_start.dot(to_start)} * {1 - 1e-14}D"
    corner = Vector.at("_corner_")
    nearer_end = Vector(
        *(f"IF(_at_end, {end}, {start})" for start, end in zip(START, END))
    )
    measured = (
        pairs.selectExpr(
            "*",
            f"{ROW_POINT.dot(START)} AS _abeam",
            f"{ROW_POINT.dot(HEADING)} AS _ahead",
            f"{end_is_nearer} AS _at_end",
        )
        .selectExpr(
            "*",
            "atan2(_ahead, _abeam) AS _foot",
            f"{level} AS _level",
            *nearer_end.named("_corner_"),
        )
        .selectExpr(
            "*",
            f"_foot > 0 AND _foot < arc AND _level >= {COINCIDENT_TOLERANCE} AS _beside",
        )
        .selectExpr(
            *pairs.columns,
            "CASE WHEN _beside THEN _foot WHEN _at_end THEN arc ELSE 0 END AS along",
            f"IF(_beside, atan2(abs({ROW_POINT.dot(POLE)}), _level), {ROW_POINT.angle_to(corner)}) AS angle",
            "IF(_beside, (_abeam * start_z + _ahead * heading_z) * pow(_level, -1), _corner_z) AS _closest_z",
        )
        .selectExpr("*", f"{andoyer_distance('angle', 'z', '_closest_z')} AS distance")
    )
    return block_filter_pushdown(
        measured.drop("_closest_z"), "along", "angle", "distance"
    )


def block_filter_pushdown(rows: DataFrame, *columns: str) -> DataFrame:
    """Keep later filters on ``columns`` from being pushed below this step.

    Pushing a filter down replaces each column by its whole formula, at every mention. The optimizer cannot look
    through a generator, so passing the values through a one-row generator has them computed once.
    """
    others = [name for name in rows.columns if name not in columns]
    return rows.selectExpr(*others, f"inline(array(struct({', '.join(columns)})))")
