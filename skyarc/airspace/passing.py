"""Count conflicts within one tile (a set of crossings and a time period), in batches of bounded size."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CLOSE_PASSAGES_SCHEMA = "crossing BIGINT, conflicts BIGINT, least_gap BIGINT"

_PASSAGE_BATCH_SIZE = 1 << 16


def count_close_passages(
    runs: pa.Table, crossings: pa.Table, start: int, end: int, gap: int
) -> pa.Table:
    """Return the count and minimum gap of passage pairs less than ``gap`` apart, for each crossing that has any.

    A pair counts if its passage on the quiet route is between ``start`` and ``end`` inclusive. All times are in
    microseconds.
    """
    runs, crossings = runs.sort_by(
        [("route", "ascending"), ("at_a", "ascending")]
    ), crossings.sort_by("busy")
    route, at_a, at_b, copies = (
        runs[name].to_numpy() for name in ("route", "at_a", "at_b", "copies")
    )
    crossing, busy, busy_share, quiet, quiet_share = (
        crossings[name].to_numpy()
        for name in ("crossing", "busy", "busy_share", "quiet", "quiet_share")
    )
    (busy_offsets, busy_counts), (quiet_offsets, quiet_counts) = _find_sorted_ranges(
        route, busy
    ), _find_sorted_ranges(route, quiet)
    active_crossings = np.flatnonzero((busy_counts > 0) & (quiet_counts > 0))
    results = [np.empty((3, 0), np.int64)]
    if not len(active_crossings):
        return _to_conflicts_table(results)

    signed_durations = (at_b - at_a).astype(float)
    start, end = max(start, int(min(at_a.min(), at_b.min()))), min(
        end, int(max(at_a.max(), at_b.max()))
    )
    # Offset the crossings in a batch along one shared timeline, so their time ranges are more than ``gap`` apart.
    stride = end - start + 4 * gap

    def count_batch_conflicts(batch: np.ndarray) -> np.ndarray:
        sizes = quiet_counts[batch]
        batch_pos = np.repeat(np.arange(len(batch)), sizes)
        run_idx = np.arange(len(batch_pos)) + np.repeat(
            quiet_offsets[batch] - (sizes.cumsum() - sizes), sizes
        )
        quiet_times = at_a[run_idx] + np.rint(
            np.repeat(quiet_share[batch], sizes) * signed_durations[run_idx]
        ).astype(np.int64)
        in_period = (quiet_times >= start) & (quiet_times <= end)
        batch_pos = batch_pos[in_period]
        run_idx = run_idx[in_period]
        query_times = quiet_times[in_period] - start + batch_pos * stride

        busy_slice = slice(
            busy_offsets[batch[0]], busy_offsets[batch[0]] + busy_counts[batch[0]]
        )
        busy_times = at_a[busy_slice] + np.rint(
            busy_share[batch, None] * signed_durations[busy_slice]
        ).astype(np.int64)
        busy_times = (
            busy_times.clip(start - gap, end + gap)
            - start
            + np.arange(len(batch))[:, None] * stride
        )
        prefix_sums = np.concatenate(
            [[0, 0], copies[busy_slice][busy_times.argsort()].cumsum()]
        )
        timeline = np.concatenate(
            [[-gap], np.sort(busy_times).ravel(), [len(batch) * stride]]
        )

        next_idx = timeline.searchsorted(query_times)
        min_gaps = np.minimum(
            query_times - timeline[next_idx - 1], timeline[next_idx] - query_times
        )
        is_conflict = min_gaps < gap
        batch_pos = batch_pos[is_conflict]
        query_times = query_times[is_conflict]
        match_counts = (
            prefix_sums[timeline.searchsorted(query_times + gap)]
            - prefix_sums[timeline.searchsorted(query_times - gap, "right")]
        )
        group_starts = np.flatnonzero(np.diff(batch_pos, prepend=-1))
        pair_counts = np.add.reduceat(
            match_counts * copies[run_idx[is_conflict]], group_starts
        )
        return np.stack(
            [
                crossing[batch[batch_pos[group_starts]]],
                pair_counts,
                np.minimum.reduceat(min_gaps[is_conflict], group_starts),
            ]
        )

    for route_crossings in np.split(
        active_crossings, np.flatnonzero(np.diff(busy[active_crossings])) + 1
    ):
        # Start a new batch at the size limit, or before the timeline would overflow int64.
        size_buckets = (
            busy_counts[route_crossings] + quiet_counts[route_crossings]
        ).cumsum() // _PASSAGE_BATCH_SIZE
        batch_ids = size_buckets + np.arange(len(route_crossings)) // max(
            2**62 // stride, 1
        )
        results += map(
            count_batch_conflicts,
            np.split(route_crossings, np.flatnonzero(np.diff(batch_ids)) + 1),
        )
    return _to_conflicts_table(results)


def _find_sorted_ranges(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and occurrence count of each value in a sorted array."""
    offsets = sorted_array.searchsorted(values)
    return offsets, sorted_array.searchsorted(values, "right") - offsets


def _to_conflicts_table(results: list[np.ndarray]) -> pa.Table:
    return pa.table(
        list(np.hstack(results)), names=["crossing", "conflicts", "least_gap"]
    )
