"""Recommend the new routes that are most likely to open."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyarc.models.holdout import split_at
from skyarc.operators.distance_join import PointIndex
from skyarc.operators.ordered import top_k_per_group, with_rank
from skyarc.operators.places import select_with_position
from skyarc.operators.relational import union_by_name, aggregate_by
from skyarc.plans.limits import repartition_across_cores
from skyarc.plans.staging import lookup, stage

_PAIR = ["iatacode", "suggested"]
_FEATURES = ["ln(size)", "ln(suggested_size)", "closeness", "domestic"]
# Smoothing offset for closeness, which is zero at the region boundary and levels off below this distance.
_SHORT_HOP_M = 200e3


def suggest_routes(
    segments: DataFrame,
    airports: DataFrame,
    cutoff: date,
    k: int = 10,
    region_km: float = 3000,
) -> DataFrame:
    """Return the top ``k`` new routes for each airport active before ``cutoff``, with a ``flown_later`` flag.

    A gravity model, fitted by logistic regression, scores each pair by the traffic of both airports. Pairs within
    ``region_km`` are also scored by closeness and whether they share a country, and they form the training set.
    Outside that radius only traffic affects the score, so an airport's best candidates are either in its region or
    at the top of the traffic ranking. No other pairs need to be scored.
    """
    train, holdout = split_at(segments, cutoff)
    existing_pairs = stage(_flown_pairs(train)).frame
    airport_traffic = aggregate_by(
        existing_pairs, ["iatacode"], size="sum(segments)", degree="count(1)"
    )
    active = stage(with_rank(airport_traffic, [], ["size DESC", "iatacode"]))
    destinations = active.lookup.selectExpr(
        "iatacode AS suggested", "size AS suggested_size", "rank"
    )

    # The top degree + k + 1 ranks leave k candidates after excluding the airport itself and its existing routes.
    top_ranks = active.frame.selectExpr(
        "iatacode", f"explode(sequence(1, degree + {k} + 1)) AS rank"
    )
    hub_pairs = top_ranks.join(destinations, "rank")
    regional_pairs = _regional_pairs(
        airports.join(active.lookup, "iatacode", "left_semi"), region_km * 1000
    )
    pairs = stage(
        aggregate_by(
            union_by_name(
                [hub_pairs.select(*_PAIR), regional_pairs, existing_pairs]
            ).filter("iatacode != suggested"),
            _PAIR,
            closeness="coalesce(max(closeness), 0)",
            domestic="coalesce(max(domestic), 0)",
            label="double(count(segments))",
        )
        .join(active.lookup.select("iatacode", "size"), "iatacode")
        .join(destinations.drop("rank"), "suggested"),
        flown="count_if(closeness > 0 AND label = 1)",
        unflown="count_if(closeness > 0 AND label = 0)",
    )
    # Train only on regional pairs: they are selected independently of the label, which avoids selection bias.
    score_expr = (
        _fit_gravity_model(pairs.frame.filter("closeness > 0"))
        if all(pairs.observed.values())
        else " + ".join(_FEATURES)
    )
    scored = pairs.frame.filter("label = 0").selectExpr("*", f"{score_expr} AS score")
    return (
        top_k_per_group(
            scored, ["iatacode"], ["score DESC", "suggested_size DESC", "suggested"], k
        )
        .join(lookup(_flown_pairs(holdout)), _PAIR, "left")
        .selectExpr(
            "iatacode", "rank", "suggested", "segments IS NOT NULL AS flown_later"
        )
    )


def _flown_pairs(segments: DataFrame) -> DataFrame:
    """Return both orderings of each flown airport pair, with ``segments`` counted across both directions."""
    pairs = segments.selectExpr(
        "stack(2, takeoff_location, landing_location, landing_location, takeoff_location) AS (iatacode, suggested)"
    )
    return aggregate_by(pairs, _PAIR, segments="count(1)")


def _regional_pairs(airports: DataFrame, radius_m: float) -> DataFrame:
    index = PointIndex(
        select_with_position(
            airports, ["iatacode AS suggested", "country AS suggested_country"]
        )
    )
    return index.near_points(
        repartition_across_cores(
            select_with_position(airports, ["iatacode", "country"]), "iatacode"
        ),
        radius_m,
    ).selectExpr(
        *_PAIR,
        f"ln({radius_m + _SHORT_HOP_M}D / (distance + {_SHORT_HOP_M}D)) AS closeness",
        "double(country = suggested_country) AS domestic",
    )


def _fit_gravity_model(pairs: DataFrame) -> str:
    """Fit the model and return its score as a SQL expression.

    Negative coefficients are clipped to zero because candidate pruning assumes that no feature lowers the score.
    """
    training_data = pairs.select(
        array_to_vector(F.expr(f"array({', '.join(_FEATURES)})")).alias("features"),
        "label",
    )
    model = GeneralizedLinearRegression(family="binomial", regParam=1e-4, tol=1e-2).fit(
        training_data
    )
    return " + ".join(
        f"{max(coef, 0):.17e} * {feature}"
        for coef, feature in zip(model.coefficients, _FEATURES)
    )
