"""Forecast daily departures per airport."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from skyarc.functions import times
from skyarc.operators.relational import union_by_name, aggregate_by
from skyarc.plans.staging import stage

# Half-life of the exponential decay used to estimate an airport's share of traffic.
_HALF_LIFE_DAYS = 180
# The whole network has enough departures to be estimated from just the last few weeks.
_NETWORK_HALF_LIFE_DAYS = 14
# The ridge penalty on the trend, in squared days. It halves a trend seen over four weeks, and damps shorter ones more.
_TREND_PENALTY = 900


def forecast_departures(segments: DataFrame, cutoff: date, days: int = 28) -> DataFrame:
    """Return ``actual`` and ``predicted`` departures for ``days`` days from ``cutoff``, per airport seen before it.

    Most airports have too few departures to model individually, so the trend and weekly seasonality are fitted on the
    whole network. The network forecast is then allocated to airports by their recent share of traffic.
    """
    first_day = f"DATE '{cutoff.isoformat()}'"
    offset = f"datediff({times.utc_day('takeoff_time')}, {first_day}) AS offset"
    daily_counts = stage(
        aggregate_by(
            segments, ["takeoff_location AS iatacode", offset], actual="count(1)"
        ),
        start="least(min(offset), -7)",
    )
    history = daily_counts.frame.filter("offset < 0")
    shares = stage(
        aggregate_by(
            history,
            ["iatacode"],
            weight=f"sum(actual * pow(2, offset / {_HALF_LIFE_DAYS}))",
        ),
        total="coalesce(nullif(sum(weight), 0), 1)",
    )
    predicted = f"weight / {shares.observed['total']:.17e} * greatest(level + slope * offset, 0)"
    return (
        shares.frame.selectExpr("*", f"explode(sequence(0, {days - 1})) AS offset")
        .selectExpr("*", "offset % 7 AS weekday")
        .join(_fit_network_model(history, daily_counts.observed["start"]), "weekday")
        .join(daily_counts.frame, ["iatacode", "offset"], "left")
        .selectExpr(
            "iatacode",
            f"{first_day} + offset AS day",
            "coalesce(actual, 0) AS actual",
            f"{predicted} AS predicted",
        )
    )


def _fit_network_model(history: DataFrame, start_offset: int) -> DataFrame:
    """Fit a ``level`` per ``weekday`` and a shared ``slope`` by ridge regression over all days.

    Days without departures are zero-filled. Weights decay exponentially, so an outlier date far in the past has
    negligible influence.
    """
    calendar = history.sparkSession.range(start_offset, 0).selectExpr(
        "int(id) AS offset", "0L AS actual"
    )
    daily_totals = aggregate_by(
        union_by_name([calendar, history]), ["offset"], total="sum(actual)"
    ).selectExpr("*", f"pow(2, offset / {_NETWORK_HALF_LIFE_DAYS}) AS weight")
    weekday_stats = aggregate_by(
        daily_totals,
        ["pmod(offset, 7) AS weekday"],
        mean_offset="sum(weight * offset) / sum(weight)",
        mean_total="sum(weight * total) / sum(weight)",
        squares="sum(weight * offset * offset) - pow(sum(weight * offset), 2) / sum(weight)",
        products="sum(weight * offset * total) - sum(weight * offset) * sum(weight * total) / sum(weight)",
    )
    fitted = stage(
        weekday_stats, slope=f"sum(products) / (sum(squares) + {_TREND_PENALTY})"
    )
    slope = f"{fitted.observed['slope']:.17e}"
    return fitted.lookup.selectExpr(
        "weekday", f"mean_total - {slope} * mean_offset AS level", f"{slope} AS slope"
    )
