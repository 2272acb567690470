"""Predict the next stop of a multi-stop flight."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from skyarc.models.holdout import split_at
from skyarc.operators.ordered import top_k_per_group
from skyarc.operators.relational import aggregate_by
from skyarc.plans.staging import lookup, stage
from skyarc.schemas import LINK

# Each leg also counts as weak evidence for the reverse direction, which helps airports with few departures.
_REVERSE_WEIGHT = 0.3


def predict_next_stops(segments: DataFrame, cutoff: date, k: int = 3) -> DataFrame:
    """Return the ``actual`` and top ``k`` ``predicted`` destinations of each leg from ``cutoff`` onwards.

    The first leg of each request is excluded. The model assumes that an aircraft either returns to its previous
    airport or follows the transition probabilities of its current airport. Both the return rate and the transition
    probabilities are estimated from the segments before the cutoff.
    """
    train, holdout = split_at(segments, cutoff)
    transition_counts = stage(
        aggregate_by(
            _with_previous_airport(train, train),
            LINK,
            flown="count(1)",
            onward="count(previous)",
            turned="count_if(landing_location = previous)",
        ),
        turn_rate="coalesce(try_divide(sum(turned), sum(onward)), 0)",
    )
    return_rate = f"{transition_counts.observed['turn_rate']:.17e}"
    weights = transition_counts.frame.selectExpr(
        "stack(2, takeoff_location, landing_location, double(flown - turned),"
        f" landing_location, takeoff_location, flown * {_REVERSE_WEIGHT}D) AS (takeoff_location, code, weight)"
    )
    transition_probs = aggregate_by(
        weights.filter("weight > 0"), ["takeoff_location", "code"], weight="sum(weight)"
    ).selectExpr(
        "*",
        f"(1 - {return_rate}) * weight / sum(weight) OVER (PARTITION BY takeoff_location) AS chance",
    )
    # The top k can be precomputed per airport because only the previous airport can displace one of them.
    top_destinations = aggregate_by(
        top_k_per_group(
            transition_probs, ["takeoff_location"], ["chance DESC", "code"], k
        ),
        ["takeoff_location"],
        favourites="collect_list(struct(-chance AS doubt, code))",
    )
    return_candidate = f"array(struct(-{return_rate} - coalesce(chance, 0) AS doubt, previous AS code))"
    ranked_codes = f"array_distinct(array_compact(sort_array(concat({return_candidate}, coalesce(favourites, array()))).code))"
    return (
        _with_previous_airport(holdout.filter("leg_no > 0"), segments)
        .join(
            lookup(transition_probs.withColumnRenamed("code", "previous")),
            ["takeoff_location", "previous"],
            "left",
        )
        .join(lookup(top_destinations), "takeoff_location", "left")
        .selectExpr(
            "segment_id",
            "landing_location AS actual",
            f"slice({ranked_codes}, 1, {k}) AS predicted",
        )
    )


def _with_previous_airport(legs: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``previous``, the takeoff airport of the request's preceding leg, or null if it is not in ``history``."""
    previous_legs = aggregate_by(
        history, ["seq", "leg_no + 1L AS leg_no"], previous="min(takeoff_location)"
    )
    return legs.join(previous_legs, ["seq", "leg_no"], "left")
