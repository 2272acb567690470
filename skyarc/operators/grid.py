"""A cubic grid over the unit sphere, whose cell keys turn geodesic joins into equi-joins.

Cells at level k have sides of 4 / 2**k sphere radii, so the eight cells of level 0 cover the whole sphere. Joins find
candidates by cell and then filter on exact distance, so the grid affects performance but never results.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from skyarc.functions.sphere import Vector

# 400 km cells. With finer ones, the extra sub-arcs per path would outweigh the reduction in candidates.
FINEST_LEVEL = 6

_AXIS_BITS = 8

# Key offsets of the cells in a 2 x 2 x 2 block, relative to its first cell.
BLOCK_OFFSETS = [
    (i << 2 * _AXIS_BITS) + (j << _AXIS_BITS) + k
    for i, j, k in product((0, 1), repeat=3)
]


def cell(point: Vector, level: str | int, shift: float = 0) -> str:
    """Return SQL for the cell key of a point, after shifting it by ``shift`` cell sides along every axis."""
    return cell_key(
        [f"floor({axis} * shiftleft(1, {level}) * 0.25D + {shift}D)" for axis in point],
        level,
    )


def cell_key(indices: Sequence[str], level: str | int) -> str:
    """Return SQL that packs a level and three cell indices into one bigint."""
    key = f"bigint({level})"
    for index in indices:
        key = f"(shiftleft({key}, {_AXIS_BITS}) + {index})"
    return key
