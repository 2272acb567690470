"""Find nearest-neighbour candidates in a snapshot of aircraft positions by sweeping along its highest-variance axis."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_AIRCRAFT_SCHEMA = "segment_id BIGINT, x DOUBLE, y DOUBLE, z DOUBLE"
SHORTLIST_SCHEMA = (
    f"day DATE, {_AIRCRAFT_SCHEMA}, shortlist ARRAY<STRUCT<{_AIRCRAFT_SCHEMA}>>"
)

_PAIR_BATCH_SIZE = 1 << 16
# Limits on the average per aircraft. Above them, a sweep is too inefficient for the snapshot and is aborted.
_MAX_COMPARISONS = 4096
_SHORTLIST_LIMIT = 32


def build_shortlists(snapshot: pa.Table, stretch: float, slack: float) -> pa.Table:
    """List each aircraft's nearest-neighbour candidates among aircraft with a different owner.

    Candidates lie within ``stretch`` times the shortest chord distance to such an aircraft, plus ``slack``. The owner
    key is (``anonymous``, ``id``). Returns an empty table if the sweep exceeds the comparison or shortlist limit.
    """
    points = np.stack([snapshot[axis].to_numpy() for axis in "xyz"])
    owners = (
        2 * np.unique(snapshot["id"].fill_null(0).to_numpy(), return_inverse=True)[1]
        + snapshot["anonymous"].to_numpy()
    )
    sweep_axis = points.var(axis=1).argmax()
    order = np.lexsort(
        [snapshot["segment_id"].fill_null(0).to_numpy(), *points, points[sweep_axis]]
    )
    snapshot, points, owners = snapshot.take(order), points[:, order], owners[order]

    targets = _deduplicate_colocated(points, owners)
    target_points = np.ascontiguousarray(points[:, targets])
    target_owners = owners[targets]
    sweep_coords = points[sweep_axis]
    insertion_idx = target_points[sweep_axis].searchsorted(sweep_coords)
    search_radius = np.full(len(snapshot), 2 * stretch + slack)
    active = {1: np.arange(len(snapshot)), -1: np.arange(len(snapshot))}
    matches = []
    num_comparisons = 0
    num_candidates = 0
    offset = 0
    while any(map(len, active.values())):
        window_size = max(offset, 8)
        for direction, queries in active.items():
            frontier = insertion_idx[queries] + direction * offset - (direction < 0)
            axis_gap = abs(
                target_points[sweep_axis].take(frontier, mode="clip")
                - sweep_coords[queries]
            )
            in_range = (
                (frontier >= 0)
                & (frontier < len(targets))
                & (axis_gap <= search_radius[queries])
            )
            active[direction], frontier = queries[in_range], frontier[in_range]
            num_comparisons += len(frontier) * window_size
            batch_size = max(_PAIR_BATCH_SIZE // window_size, 1)
            for start in range(0, len(frontier), batch_size):
                if num_comparisons > _MAX_COMPARISONS * len(
                    snapshot
                ) or num_candidates > _SHORTLIST_LIMIT * len(snapshot):
                    return _to_shortlist_table(snapshot[:0], order[:0], order[:0])
                batch = active[direction][start : start + batch_size]
                window_idx = frontier[
                    start : start + batch_size, None
                ] + direction * np.arange(window_size)
                candidate_idx = window_idx.clip(0, len(targets) - 1)
                chord = np.sqrt(
                    sum(
                        (target[candidate_idx] - query[batch, None]) ** 2
                        for query, target in zip(points, target_points)
                    )
                )
                chord[
                    (candidate_idx != window_idx)
                    | (target_owners[candidate_idx] == owners[batch, None])
                ] = np.inf
                search_radius[batch] = np.minimum(
                    search_radius[batch], chord.min(axis=1) * stretch + slack
                )
                hits = np.nonzero(chord <= search_radius[batch, None])
                matches.append((batch[hits[0]], candidate_idx[hits], chord[hits]))
                num_candidates += len(hits[0])
        offset += window_size

    query_idx, candidate_idx, chord = map(np.concatenate, zip(*matches))
    within_radius = chord <= search_radius[query_idx]
    return _to_shortlist_table(
        snapshot, query_idx[within_radius], targets[candidate_idx[within_radius]]
    )


def _deduplicate_colocated(points: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Return the indices of the first aircraft at each position and the first there with a different owner.

    Input must be sorted by position and ID. Two per position are enough, since a query excludes only one owner.
    """
    is_group_start = np.concatenate([[True], np.diff(points).any(axis=0)])
    group_starts = np.flatnonzero(is_group_start)
    group_ids = is_group_start.cumsum() - 1
    other_owner_idx = np.flatnonzero(owners != owners[group_starts][group_ids])
    return np.sort(
        np.concatenate(
            [
                group_starts,
                other_owner_idx[np.diff(group_ids[other_owner_idx], prepend=-1) > 0],
            ]
        )
    )


def _to_shortlist_table(
    snapshot: pa.Table, query_idx: np.ndarray, candidate_idx: np.ndarray
) -> pa.Table:
    columns = ["segment_id", *"xyz"]
    candidate_idx = candidate_idx[query_idx.argsort()]
    candidates = pa.StructArray.from_arrays(
        [snapshot[name].combine_chunks().take(candidate_idx) for name in columns],
        columns,
    )
    offsets = np.concatenate(
        [[0], np.bincount(query_idx, minlength=len(snapshot)).cumsum()]
    ).astype(np.int32)
    return snapshot.select(["day", *columns]).append_column(
        "shortlist", pa.ListArray.from_arrays(offsets, candidates)
    )
