"""Cluster airports by their distribution of departures over local hours."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from skyarc.functions import sphere, times
from skyarc.operators.relational import aggregate_by
from skyarc.plans.branches import run_concurrently
from skyarc.plans.staging import stage

_HOURS = range(24)
_KMEANS_RUNS = 3
# Effectively unlimited: every iteration lowers the cost, so k-means converges long before this.
_MAX_ITERATIONS = 2**31 - 1


def departure_profiles(
    segments: DataFrame, airports: DataFrame, min_departures: int = 20
) -> DataFrame:
    """Return each airport's total ``departures`` and its ``profile``, the share of departures per local hour.

    Airports without a position or with fewer than ``min_departures`` departures are excluded.
    """
    utc_hour = f"pmod({times.period_index('takeoff_time', times.HOUR)}, 24) AS utc_hour"
    utc_offsets = airports.filter(sphere.has_position()).selectExpr(
        "iatacode", "floor(longitude % 360 / 15 + 0.5D) AS zone"
    )
    hourly_counts = (
        aggregate_by(
            segments, ["takeoff_location AS iatacode", utc_hour], takeoffs="count(1)"
        )
        .join(utc_offsets, "iatacode")
        .selectExpr("*", "pmod(utc_hour + zone, 24) AS hour")
    )
    shares = ", ".join(
        f"sum(IF(hour = {hour}, takeoffs, 0)) / sum(takeoffs)" for hour in _HOURS
    )
    profiles = aggregate_by(
        hourly_counts,
        ["iatacode"],
        departures="sum(takeoffs)",
        profile=f"array({shares})",
    )
    return profiles.filter(f"departures >= {min_departures}")


def cluster_profiles(profiles: DataFrame, k: int = 4) -> DataFrame:
    """Add each profile's ``cluster``, using the lowest-cost model from several k-means runs.

    Produces fewer than ``k`` clusters if there are too few distinct profiles.
    """
    staged = stage(profiles)
    if staged.rows < 2:
        return staged.frame.selectExpr("*", "0 AS cluster")
    training_data = staged.frame.withColumn("features", array_to_vector("profile"))
    estimators = [
        KMeans(
            k=k, seed=seed, maxIter=_MAX_ITERATIONS, tol=1e-9, predictionCol="cluster"
        )
        for seed in range(_KMEANS_RUNS)
    ]
    models = run_concurrently(
        profiles.sparkSession,
        *(partial(estimator.fit, training_data) for estimator in estimators),
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(training_data)
        .drop("features")
    )
