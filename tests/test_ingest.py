"""Tests for ingesting itineraries into a store and exporting its contents."""

import pytest

from skyarc.ingest import jobs, maintenance
from tests.support.work import get_plan_metrics


def test_airport_traffic_summary_finds_latest_departures_without_window_ranking(spark):
    legs = [
        ("A", "B", 1, 1),
        ("A", "B", 2, None),
        ("A", "C", 2, 7),
        ("A", "B", 2, 5),
        ("B", "A", 3, None),
    ]
    segments_df = spark.createDataFrame(
        legs, ["takeoff_location", "landing_location", "at", "flight_id"]
    )
    airports_df = spark.createDataFrame([(code,) for code in "ABCD"], ["iatacode"])

    summary_df = maintenance.summarise_airport_traffic(
        segments_df.selectExpr("*", "timestamp_seconds(at) AS takeoff_time"),
        airports_df,
    )
    summary_df = summary_df.selectExpr(
        "iatacode",
        "departures",
        "arrivals",
        "unix_seconds(last_takeoff)",
        "last_flight_id",
    )

    expected = [
        ("A", 4, 1, 2, 5),
        ("B", 1, 3, 3, None),
        ("C", 0, 1, None, None),
        ("D", 0, 0, None, None),
    ]
    assert sorted(summary_df.collect()) == expected
    assert not get_plan_metrics(summary_df, "WindowGroupLimit", "numOutputRows")
