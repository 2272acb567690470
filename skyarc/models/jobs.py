"""Jobs that train the models on a data directory and return predictions alongside actuals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyarc.models import durations, forecast, new_routes, next_stop, rhythms
from skyarc.sources.tables import read_table, read_tables

# Default train/test cutoff: the first day excluded from training.
DEFAULT_CUT = date(2024, 5, 1)


def leg_duration_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUT
) -> DataFrame:
    """Train on legs before ``cutoff`` and predict the durations of later legs, including those on unseen routes."""
    return durations.predict_durations(
        *read_tables(spark, data_dir, "segments", "airports"), cutoff
    )


def departure_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUT
) -> DataFrame:
    """Forecast each airport's daily departures for the next four weeks."""
    return forecast.forecast_departures(read_table(spark, data_dir, "segments"), cutoff)


def airport_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airports into four clusters by their hourly departure profiles in local time."""
    return rhythms.cluster_profiles(
        rhythms.departure_profiles(
            *read_tables(spark, data_dir, "segments", "airports")
        )
    )


def next_stop_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUT
) -> DataFrame:
    """Predict the next stop of a multi-stop flight from its previous legs."""
    return next_stop.predict_next_stops(read_table(spark, data_dir, "segments"), cutoff)


def new_route_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUT
) -> DataFrame:
    """Predict the ten most likely new routes for each airport."""
    return new_routes.suggest_routes(
        *read_tables(spark, data_dir, "segments", "airports"), cutoff
    )
