"""Graph analysis jobs that read their input from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyarc.network import communities, connectivity, journeys, pagerank, paths
from skyarc.sources.tables import read_table, read_tables


def airport_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly and strongly connected components of the airport network."""
    return connectivity.airport_groups(
        *read_tables(spark, data_dir, "segments", "airports")
    )


def linked_flight_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve flight ids that share physical legs, directly or transitively, to one canonical id."""
    return connectivity.canonical_flight_ids(read_table(spark, data_dir, "segments"))


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank in the traffic-weighted network."""
    return pagerank.pagerank(read_table(spark, data_dir, "segments"))


def shortest_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs shortest paths over the flight network, by number of legs and by distance."""
    return paths.shortest_chains(*read_tables(spark, data_dir, "segments", "airports"))


def airport_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute betweenness centrality to find the transfer airports that shortest paths depend on most."""
    return paths.betweenness(read_table(spark, data_dir, "segments"))


def earliest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest arrival from the busiest airport for each start day and destination."""
    segments = read_table(spark, data_dir, "segments")
    return journeys.earliest_arrivals_from(segments, journeys.busiest_airport(segments))


def airport_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airports into communities: regional markets whose traffic is mostly internal."""
    return communities.find_communities(
        *read_tables(spark, data_dir, "segments", "airports")
    )
