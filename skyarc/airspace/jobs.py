"""Airspace analysis jobs that read their input tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyarc.airspace import (
    conflicts,
    corridors,
    crossings,
    diversions,
    neighbours,
    positions,
)
from skyarc.sources.tables import read_tables

_TABLES = ("segments", "airports")


def route_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every pair of flown routes that intersect without sharing an airport, and their crossing point."""
    return crossings.build_crossing_map(*read_tables(spark, data_dir, *_TABLES))


def flight_crossing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each stored flight, count the legs of other flights that its path touches or crosses."""
    return crossings.count_crossings_per_flight(*read_tables(spark, data_dir, *_TABLES))


def planned_path_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much stored traffic each planned path would cross."""
    return crossings.count_crossed_traffic(
        *read_tables(spark, data_dir, "path_probes", *_TABLES)
    )


def daily_crossing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each day's traffic into connected components of intersecting paths."""
    return crossings.find_daily_components(*read_tables(spark, data_dir, *_TABLES))


def crossing_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the aircraft pairs that passed each route crossing within 15 minutes of each other."""
    return conflicts.find_crossing_conflicts(*read_tables(spark, data_dir, *_TABLES))


def nearest_airborne_neighbour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each airborne aircraft's nearest neighbour in a daily snapshot at noon UTC."""
    return neighbours.find_nearest_neighbours(*read_tables(spark, data_dir, *_TABLES))


def traffic_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a global heat map from aircraft positions sampled every 15 minutes."""
    return positions.build_density_grid(*read_tables(spark, data_dir, *_TABLES))


def route_diversion_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each flown route's maximum distance from the nearest airport."""
    return diversions.estimate_diversion_gaps(*read_tables(spark, data_dir, *_TABLES))


def air_corridor_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover busy air corridors that many routes share for part of their paths."""
    return corridors.discover_corridors(*read_tables(spark, data_dir, *_TABLES))
