"""Traffic report jobs that read from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyarc.sources.store import Store
from skyarc.sources.tables import read_table, read_tables
from skyarc.traffic import connections, estimates, movements, quality, summaries


def leg_continuity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights whose consecutive legs have mismatched airports or overlap in time."""
    return quality.find_continuity_breaks(read_table(spark, data_dir, "segments"))


def implausible_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag segments that take under a third of, or over three times, the median duration between their airports."""
    return quality.find_duration_outliers(read_table(spark, data_dir, "segments"))


def late_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests ingested more than an hour late, along with their delay."""
    return quality.find_late_requests(read_table(spark, data_dir, "segments"))


def shared_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find physical legs stored under multiple flight ids, such as codeshares."""
    return quality.find_shared_legs(read_table(spark, data_dir, "segments"))


def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each flown route's distance, traffic and typical duration."""
    return summaries.summarize_routes(
        *read_tables(spark, data_dir, "segments", "airports")
    )


def flight_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each flight's origin, destination, legs, airborne time and distance flown."""
    return summaries.summarize_flights(
        *read_tables(spark, data_dir, "segments", "airports")
    )


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each airport's top five destinations by traffic."""
    return summaries.rank_top_destinations(read_table(spark, data_dir, "segments"))


def country_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic between countries, with subtotals per departure country and a grand total."""
    return summaries.rollup_country_flows(
        *read_tables(spark, data_dir, "segments", "airports")
    )


def route_monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which routes opened, closed or continued each month."""
    return summaries.compute_monthly_route_changes(
        read_table(spark, data_dir, "segments")
    )


def airport_daily_traffic(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish and return daily departures and arrivals per airport, with a rolling seven-day total."""
    daily_counts = movements.count_daily_movements(
        read_table(spark, data_dir, "segments")
    )
    return Store(spark, store_dir).publish("airport_daily_traffic", daily_counts)


def airport_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each airport's 60-minute window with the most takeoffs and landings."""
    return movements.find_peak_hours(read_table(spark, data_dir, "segments"))


def daily_peak_airborne(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily peak number of concurrently airborne aircraft worldwide."""
    return movements.compute_peak_airborne(read_table(spark, data_dir, "segments"))


def stopover_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long multi-stop flights stay on the ground at each airport."""
    return connections.ground_times(read_table(spark, data_dir, "segments"))


def connection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the onward departures between 45 minutes and 4 hours after each arrival."""
    return connections.onward_counts(read_table(spark, data_dir, "segments"))


def next_return_leg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first direct return departure after each segment lands."""
    return connections.next_returns(read_table(spark, data_dir, "segments"))


def approx_airport_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and all-time distinct flight counts per airport."""
    return estimates.flights_per_airport(read_table(spark, data_dir, "segments"))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 flight duration per departure airport."""
    return estimates.duration_quantiles(read_table(spark, data_dir, "segments"))


def approx_frequent_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequently submitted airport sequences."""
    return estimates.estimate_frequent_sequences(
        read_table(spark, data_dir, "itineraries")
    )
