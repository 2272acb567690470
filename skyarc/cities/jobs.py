"""Jobs that build city reports from the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyarc.cities import exposure, proximity
from skyarc.sources.store import Store
from skyarc.sources.tables import read_tables

_TABLES = ("segments", "airports", "cities")


def closest_approach(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish and return the table of flight-city pairs under 10 km apart, with the closest leg for each."""
    passes = exposure.find_closest_passes(*read_tables(spark, data_dir, *_TABLES))
    return Store(spark, store_dir).publish("closest_approach", passes)


def city_overflights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the segments, flights and routes that pass within 50 km of each city."""
    return exposure.aggregate_overflights(*read_tables(spark, data_dir, *_TABLES))


def approx_city_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct flights that pass within 500 km of each city."""
    return exposure.estimate_distinct_flights(*read_tables(spark, data_dir, *_TABLES))


def city_latest_flights(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish and return a serving table of the three latest flights within 100 km of each city."""
    latest = exposure.get_latest_flights(*read_tables(spark, data_dir, *_TABLES))
    return Store(spark, store_dir).publish("city_latest_flights", latest)


def flight_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the countries whose cities each flight passes within 100 km, and those of them where it does not stop."""
    return exposure.find_countries_passed(*read_tables(spark, data_dir, *_TABLES))


def nearest_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest airports with departures for each city."""
    return proximity.find_closest_airports(
        *read_tables(spark, data_dir, "cities", "airports", "segments")
    )


def city_nearest_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest flown route for each city."""
    return proximity.find_closest_route(
        *read_tables(spark, data_dir, "cities", "airports", "segments")
    )
