"""Tests that sketch estimates are within their documented error bounds of the exact values."""

import pytest

from skyarc import schemas
from skyarc.cities.exposure import estimate_distinct_flights
from skyarc.cities.jobs import approx_city_flights
from skyarc.traffic import jobs
from tests.support.work import get_plan_metrics


def assert_close_counts(estimated: list[dict], exact: list[dict]) -> None:
    estimates, exact_counts = (
        {tuple(row.values())[:-1]: row["flights"] for row in rows}
        for rows in (estimated, exact)
    )
    assert len(estimated) == len(exact) and estimates.keys() == exact_counts.keys()
    errors = [
        (abs(estimates[key] - count), count) for key, count in exact_counts.items()
    ]
    assert all(
        error <= (max(0.15 * count, 3) if count else 0) for error, count in errors
    )
    assert sum(error <= max(0.05 * count, 1) for error, count in errors) >= 0.95 * len(
        errors
    )


def test_sketches_are_not_shuffled_or_sorted_per_city(spark, any_limits):
    airports_df = spark.createDataFrame(
        [("A", None, None, 0.0, 0.0), ("B", None, None, 0.0, 10.0)], schemas.AIRPORTS
    )
    segments_df = spark.range(20_000).selectExpr(
        "id AS flight_id", "'A' AS takeoff_location", "'B' AS landing_location"
    )
    cities_df = spark.range(1000).selectExpr(
        "string(id) AS name",
        "string(NULL) AS province",
        "'X' AS country",
        "1D AS latitude",
        "id / 100 AS longitude",
    )

    estimates_df = estimate_distinct_flights(segments_df, airports_df, cities_df)

    assert [row.flights for row in estimates_df.collect()] == pytest.approx(
        [20_000] * 1000, rel=0.05
    )
    assert set(
        get_plan_metrics(estimates_df, "ObjectHashAggregate", "numTasksFallBacked")
    ) == {0}
    assert sum(get_plan_metrics(estimates_df, "Exchange", "dataSize")) < 1 << 20
