"""Approximate aggregations using mergeable sketches, which bound the shuffle size per group at any traffic volume."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyarc.functions import times
from skyarc.operators.relational import aggregate_by

# 2**14 registers give a standard error of 0.8%.
FLIGHT_SKETCH = "hll_sketch_agg(flight_id, 14)"
MERGED_FLIGHTS = "hll_sketch_estimate(hll_union_agg(sketch))"

# Relative rank error of quantiles is at most 1 / accuracy. Sequence count error is about one request in 4,000.
_QUANTILE_ACCURACY = 2_000
_TRACKED_SEQUENCES = 10_000


def flights_per_airport(segments: DataFrame) -> DataFrame:
    """Estimate distinct flights per airport and takeoff month. Rows with a null ``month`` hold the all-time count."""
    airport_flights = segments.filter("flight_id IS NOT NULL").selectExpr(
        "explode(array(takeoff_location, landing_location)) AS iatacode",
        f"{times.utc_month('takeoff_time')} AS month",
        "flight_id",
    )
    monthly_sketches = aggregate_by(
        airport_flights, ["iatacode", "month"], sketch=FLIGHT_SKETCH
    )
    period_sketches = monthly_sketches.selectExpr(
        "iatacode", "explode(array(month, NULL)) AS month", "sketch"
    )
    return aggregate_by(period_sketches, ["iatacode", "month"], flights=MERGED_FLIGHTS)


def duration_quantiles(segments: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 flight duration, in whole seconds, per departure airport."""
    seconds_expr = f"{times.FLYING_MICROS} div {times.SECOND}"
    return aggregate_by(
        segments,
        ["takeoff_location AS iatacode"],
        segments="count(1)",
        quantiles=f"percentile_approx({seconds_expr}, array(0.5D, 0.9D, 0.99D), {_QUANTILE_ACCURACY})",
    ).selectExpr(
        "iatacode",
        "segments",
        "quantiles[0] AS p50_s",
        "quantiles[1] AS p90_s",
        "quantiles[2] AS p99_s",
    )


def estimate_frequent_sequences(
    itineraries: DataFrame, min_support: float = 0.0015
) -> DataFrame:
    """Find airport sequences whose estimated share of requests with a complete sequence is at least ``min_support``."""
    sequences = (
        itineraries.selectExpr("seq", "stops.airport AS codes")
        .filter(
            "array_size(codes) > 1 AND array_size(array_compact(codes)) = array_size(codes)"
        )
        .selectExpr("seq", "to_json(codes) AS codes")
        .distinct()
    )
    top_sequences = aggregate_by(
        sequences,
        [],
        total="count(1)",
        top=f"approx_top_k(codes, {_TRACKED_SEQUENCES}, {_TRACKED_SEQUENCES})",
    )
    return (
        top_sequences.selectExpr("total", "inline(top)")
        .filter(f"count >= {min_support}D * total")
        .selectExpr("from_json(item, 'ARRAY<STRING>') AS airports", "count AS requests")
    )
