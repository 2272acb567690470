"""Traffic aggregations by route, flight, airport and country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyarc.functions import sphere, times
from skyarc.operators.ordered import medians, top_k_per_group
from skyarc.operators.places import ROUTE_OF_SEGMENT, with_length, with_route
from skyarc.operators.relational import aggregate_by
from skyarc.plans.staging import lookup, stage
from skyarc.schemas import LINK, ROUTE


def summarize_routes(segments: DataFrame, airports: DataFrame) -> DataFrame:
    """Return one row per flown route with its traffic counts, median flight time and length."""
    routed_df = with_route(segments)
    totals_df = aggregate_by(
        routed_df,
        ROUTE,
        segments="count(1)",
        from_a="count_if(takeoff_location = airport_a)",
        flights="count(DISTINCT flight_id)",
        first_takeoff="min(takeoff_time)",
        last_takeoff="max(takeoff_time)",
    )
    return with_length(
        totals_df.join(medians(routed_df, ROUTE, times.FLYING_MICROS), ROUTE), airports
    ).selectExpr(
        *totals_df.columns,
        f"median / {times.SECOND} AS median_s",
        f"{sphere.round_half_even('length')} AS length_m",
    )


def summarize_flights(segments: DataFrame, airports: DataFrame) -> DataFrame:
    """Return one row per flight ID with its origin, destination, leg count, airborne time and distance.

    The distance is null if any leg has no length.
    """
    return aggregate_by(
        _with_link_length(segments, airports).filter("flight_id IS NOT NULL"),
        ["flight_id"],
        origin="min_by(takeoff_location, struct(takeoff_time, segment_id))",
        destination="max_by(landing_location, struct(takeoff_time, segment_id))",
        first_takeoff="min(takeoff_time)",
        last_landing="max(landing_time)",
        legs="count(1)",
        requests="count(DISTINCT seq)",
        airborne_s=f"sum(double({times.FLYING_MICROS})) / {times.SECOND}",
        flown_km="IF(count(length) = count(1), sum(length) / 1000, NULL)",
    )


def rank_top_destinations(segments: DataFrame, k: int = 5) -> DataFrame:
    """Return each airport's top ``k`` destinations by segment count, with their share of its total departures."""
    shares_df = aggregate_by(segments, LINK, segments="count(1)").selectExpr(
        "*", "segments / sum(segments) OVER (PARTITION BY takeoff_location) AS share"
    )
    ranked_df = top_k_per_group(
        shares_df, ["takeoff_location"], ["segments DESC", "landing_location"], k
    )
    return ranked_df.select(
        "takeoff_location", "rank", "landing_location", "segments", "share"
    )


def rollup_country_flows(segments: DataFrame, airports: DataFrame) -> DataFrame:
    """Roll up traffic at three levels: country ``pair``, ``origin`` country and grand ``total``."""
    flows_df = _with_link_length(segments, airports)
    for join_key, country_col in zip(LINK, ("from_country", "to_country")):
        flows_df = flows_df.join(
            airports.selectExpr(f"iatacode AS {join_key}", f"country AS {country_col}"),
            join_key,
            "left",
        )
    totals_df = flows_df.rollup("from_country", "to_country").agg(
        F.expr(
            "CASE grouping_id() WHEN 0 THEN 'pair' WHEN 1 THEN 'origin' ELSE 'total' END AS level"
        ),
        F.expr("count(1) AS segments"),
        F.expr("count(DISTINCT flight_id) AS flights"),
        F.expr("coalesce(sum(length), 0) / 1000 AS flown_km"),
    )
    return totals_df.selectExpr("level", "* EXCEPT (level)")


def compute_monthly_route_changes(segments: DataFrame) -> DataFrame:
    """Compare each route's traffic month over month and label it as opened, closed or continued.

    The first month in the data is excluded because it has no previous month.
    """
    monthly = stage(
        aggregate_by(
            segments,
            [*ROUTE_OF_SEGMENT, f"{times.utc_month('takeoff_time')} AS month"],
            segments="count(1)",
        ),
        first="min(month)",
        last="max(month)",
    )
    stacked_df = monthly.frame.selectExpr(
        *ROUTE,
        "stack(2, month, segments, 0L, add_months(month, 1), 0L, segments) AS (month, now, before)",
    ).filter(
        (F.col("month") > monthly.observed["first"])
        & (F.col("month") <= monthly.observed["last"])
    )
    return aggregate_by(
        stacked_df,
        [*ROUTE, "month"],
        segments="sum(now)",
        previous_segments="sum(before)",
        status="CASE WHEN sum(before) = 0 THEN 'opened' WHEN sum(now) = 0 THEN 'closed' ELSE 'continued' END",
    )


def _with_link_length(segments: DataFrame, airports: DataFrame) -> DataFrame:
    """Add a ``length`` column to the segments, computed once per distinct link."""
    return segments.join(
        lookup(with_length(segments.select(LINK).distinct(), airports, LINK)),
        LINK,
        "left",
    )
