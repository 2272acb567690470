"""PageRank over the traffic-weighted network."""

from __future__ import annotations

from itertools import combinations_with_replacement, count

import numpy as np
from pyspark.sql import DataFrame

from skyarc.network.graph import (
    flown_links,
    linked_airports,
    propagate,
    with_self_loops,
)
from skyarc.plans.staging import Staged, lookup, stage_step

_STEPS = 8
_STEP_PAIRS = list(combinations_with_replacement(range(_STEPS), 2))


def pagerank(
    segments: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return each airport's PageRank ``score``: its share of visits in a random walk over segments with teleportation.

    Iterates ``visits = 1 + damping * inflow`` and normalises at the end, which handles dangling nodes (airports
    without departures). Stops when the L1 residual, relative to the total, is within ``tolerance``. Power iteration
    converges slowly on isolated components, so every few steps the loop restarts from the best linear combination of
    the recent iterates (reduced rank extrapolation).
    """
    links = flown_links(segments).frame
    weighted_links = links.selectExpr(
        "*",
        f"{damping}D * segments / sum(segments) OVER (PARTITION BY airport) AS share",
    )
    transitions = lookup(
        with_self_loops(weighted_links.drop("segments"), linked_airports(links))
    )

    deltas = [f"(visits_{k + 1} - visits_{k})" for k in range(_STEPS)]
    dot_products = {
        f"product_{j}_{k}": f"sum({deltas[j]} * {deltas[k]})" for j, k in _STEP_PAIRS
    }
    state = linked_airports(links).selectExpr(
        "airport", f"{1 / (1 - damping)}D AS visits_0"
    )
    last_residual = np.inf
    for stage_no in count():
        for k in range(_STEPS):
            history = {
                f"visits_{j}": f"max(IF(stay, visits_{j}, NULL))" for j in range(k + 1)
            }
            state = propagate(
                state,
                transitions,
                **history,
                **{f"visits_{k + 1}": f"1 + coalesce(sum(share * visits_{k}), 0)"},
            )
        staged = stage_step(
            stage_no,
            state,
            total=f"sum(visits_{_STEPS})",
            movement=f"sum(abs({deltas[-1]}))",
            **dot_products,
        )
        total = staged.observed["total"] or 1
        residual = staged.observed["movement"] or 0
        if residual <= tolerance * total:
            break
        # Disable extrapolation permanently once it falls behind the guaranteed convergence rate of power iteration.
        last_residual = residual if residual <= last_residual * damping**_STEPS else 0
        weights = (
            _extrapolation_weights(staged) if last_residual else np.eye(_STEPS)[-1]
        )
        weighted_sum = " + ".join(
            f"{weight:.17e} * visits_{k + 1}" for k, weight in enumerate(weights)
        )
        state = staged.frame.selectExpr("airport", f"{weighted_sum} AS visits_0")
    return staged.frame.selectExpr(
        "airport AS iatacode", f"visits_{_STEPS} / {total:.17e} AS score"
    )


def _extrapolation_weights(iterates: Staged) -> np.ndarray:
    """Return the weights, summing to one, that minimise the norm of the weighted sum of the step deltas."""
    gram = np.zeros((_STEPS, _STEPS))
    for j, k in _STEP_PAIRS:
        gram[j, k] = gram[k, j] = iterates.observed[f"product_{j}_{k}"]
    weights = np.linalg.solve(gram + 1e-13 * np.diag(gram.diagonal()), np.ones(_STEPS))
    return weights / weights.sum()
