"""Predict flight durations from distance and direction."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyarc.functions import sphere, times
from skyarc.functions.sphere import END, START
from skyarc.models.holdout import split_at
from skyarc.operators.places import with_airport_path
from skyarc.operators.relational import union_by_name, aggregate_by
from skyarc.plans.staging import lookup, stage
from skyarc.schemas import LINK

# An eastbound path's great-circle pole lies north, so ``pole_z`` measures alignment with the prevailing wind.
_FEATURES = ["km", "km * sign(pole_z)", "km * pole_z"]
# Approximate taxi and climb overhead, as an equivalent cruise distance.
_OVERHEAD_KM = 300
# A link whose median differs by more than this factor from links of similar distance is treated as a data entry error.
_PLAUSIBLE_FACTOR = 1.5
# Number of segments at which a link's own median has the same weight as the regression.
_PRIOR_SEGMENTS = 20

_SECONDS = f"{times.FLYING_MICROS} div {times.SECOND}"


def predict_durations(
    segments: DataFrame, airports: DataFrame, cutoff: date
) -> DataFrame:
    """Return ``actual_s`` and ``predicted_s`` for every segment that has a path and departs on or after ``cutoff``.

    A linear regression is fitted to each link's median duration, so it is robust to data entry errors and the training
    set does not grow with traffic. Unseen links use the regression alone, while known links blend it with their own
    median. The result is empty if there are no segments before the cutoff.
    """
    train_df, test_df = split_at(segments, cutoff)
    durations = union_by_name(
        [train_df.selectExpr(*LINK, f"{_SECONDS} AS seconds"), test_df.select(*LINK)]
    )
    links = aggregate_by(
        durations,
        LINK,
        flown="count(seconds)",
        usual="double(percentile_approx(seconds, 0.5))",
    )
    distance_bucket = f"floor(4 * log2(km + {_OVERHEAD_KM}))"
    is_plausible = (
        f"usual BETWEEN typical / {_PLAUSIBLE_FACTOR} AND typical * {_PLAUSIBLE_FACTOR}"
    )
    link_features = stage(
        with_airport_path(links, airports, LINK)
        .selectExpr(
            *links.columns, "pole_z", f"{sphere.distance(START, END)} / 1000 AS km"
        )
        .selectExpr(
            "*",
            f"percentile_approx(usual, 0.5) OVER (PARTITION BY {distance_bucket}) AS typical",
        )
        .selectExpr("*", f"IF({is_plausible}, flown, 0) AS evidence"),
        known="count_if(evidence > 0)",
    )
    can_train = link_features.observed["known"] > 0
    regression = (
        _fit_regression(link_features.frame.filter("evidence > 0"))
        if can_train
        else "0D"
    )
    blend = f"(evidence * coalesce(usual, 0) + {_PRIOR_SEGMENTS} * ({regression})) / (evidence + {_PRIOR_SEGMENTS})"
    predictions = link_features.frame.filter(F.lit(can_train)).selectExpr(
        *LINK, f"greatest({blend}, 1) AS predicted_s"
    )
    return test_df.join(lookup(predictions), LINK).selectExpr(
        "segment_id", f"{_SECONDS} AS actual_s", "predicted_s"
    )


def _fit_regression(links: DataFrame) -> str:
    """Fit a regression weighted to minimise relative rather than absolute error, and return it as a SQL expression."""
    train_df = links.select(
        array_to_vector(F.expr(f"array({', '.join(_FEATURES)})")).alias("features"),
        F.col("usual").alias("label"),
        F.expr(
            f"least(evidence, {_PRIOR_SEGMENTS}) * pow(km / {_OVERHEAD_KM} + 1, -2) AS weight"
        ),
    )
    model = LinearRegression(weightCol="weight", solver="normal").fit(train_df)
    terms = [
        f"{coefficient:.17e} * {feature}"
        for coefficient, feature in zip(model.coefficients, _FEATURES)
    ]
    return " + ".join([f"{model.intercept:.17e}", *terms])
