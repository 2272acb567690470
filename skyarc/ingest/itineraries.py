"""Split multi-stop itineraries into legs and validate each request as a whole.

An itinerary has ``seq``, ``flight_id`` and ``stops``. Except for :func:`deduplicate_requests`, these functions expect
one row per ``seq``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from skyarc.operators.relational import aggregate_by
from skyarc.plans.limits import listed_codes
from skyarc.plans.staging import lookup, stage
from skyarc.schemas import LEG, LINK

# Rejection reasons and the conditions that make a leg invalid, in order of precedence.
_VALIDATION_RULES = {
    "missing_field": " OR ".join(f"{column} IS NULL" for column in LEG),
    "unknown_airport": " OR ".join(f"{column}_known IS NULL" for column in LINK),
    "time_order": "takeoff_time >= landing_time",
}
_REJECTION_REASONS = f"array({', '.join(map(repr, _VALIDATION_RULES))})"


def deduplicate_requests(itineraries: DataFrame) -> DataFrame:
    """Keep one row per ``seq``; rows that share a ``seq`` are duplicate deliveries of the same request."""
    return itineraries.dropDuplicates(["seq"])


def split_legs(itineraries: DataFrame) -> DataFrame:
    """Explode itineraries into legs, pairing each stop's airport and takeoff with the next's airport and landing."""
    num_legs = "greatest(array_size(stops) - 1, 0)"
    return (
        itineraries.selectExpr(
            "*",
            f"slice(stops, 1, {num_legs}) AS leaves",
            f"slice(stops, 2, {num_legs}) AS reaches",
        )
        .selectExpr(
            "seq",
            "flight_id",
            "posexplode(arrays_zip(leaves, reaches)) AS (leg_no, leg)",
        )
        .selectExpr(
            "seq",
            "leg_no",
            "flight_id",
            "leg.leaves.airport AS takeoff_location",
            "leg.leaves.takeoff_time AS takeoff_time",
            "leg.reaches.airport AS landing_location",
            "leg.reaches.landing_time AS landing_time",
        )
    )


def validate_itinerary_legs(itineraries: DataFrame, airports: DataFrame) -> DataFrame:
    """Return each leg with its rejection ``reason``, if any, and whether its whole request is ``accepted``."""
    return _with_validation_error(split_legs(itineraries), airports).selectExpr(
        "seq",
        "leg_no",
        "flight_id",
        *LEG,
        f"get({_REJECTION_REASONS}, fault) AS reason",
        "count(fault) OVER (PARTITION BY seq) = 0 AS accepted",
    )


def get_accepted_legs(itineraries: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the legs of requests in which every leg is valid."""
    return (
        validate_itinerary_legs(itineraries, airports)
        .filter("accepted")
        .drop("reason", "accepted")
    )


def get_rejected_requests(itineraries: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the ``seq`` and highest-precedence ``reason`` of each request that fails validation."""
    invalid_legs = _with_validation_error(split_legs(itineraries), airports).filter(
        "fault IS NOT NULL"
    )
    without_stops = itineraries.filter("stops IS NULL").selectExpr(
        "seq", "'missing_field' AS reason"
    )
    return aggregate_by(
        invalid_legs, ["seq"], reason=f"get({_REJECTION_REASONS}, min(fault))"
    ).unionByName(without_stops)


def with_rejection(
    requests: DataFrame, airports: DataFrame, among: str = "true"
) -> DataFrame:
    """Add ``rejection``: the :func:`get_rejected_requests` reason for rows matching the ``among`` predicate, or null.

    If there are few enough airport codes to inline in an IN list, each request is validated within its own row,
    without a shuffle. Otherwise the requests are staged and their legs are joined to the airports.
    """
    max_codes = listed_codes(requests.sparkSession)
    # Hex-encode the codes so they need no escaping as SQL literals.
    codes = [
        f"'{code}'"
        for (code,) in airports.selectExpr("hex(iatacode) AS code")
        .dropna()
        .take(max_codes + 1)
    ]
    if len(codes) > max_codes:
        requests = stage(requests, as_table=True).frame
        rejected = get_rejected_requests(
            requests.filter(among), airports
        ).withColumnRenamed("reason", "rejection")
        return requests.join(lookup(rejected), "seq", "left")

    is_known = f"hex(stop.airport) IN ({', '.join(codes)})" if codes else "false"
    is_out_of_order = "(stop, i) -> stop.takeoff_time >= get(stops, i + 1).landing_time"
    rejection = f"""CASE
        WHEN stops IS NULL THEN 'missing_field'
        WHEN array_size(stops) < 2 THEN NULL
        WHEN {any_leg_field("stops", lambda value: f"{value} IS NULL")} THEN 'missing_field'
        WHEN NOT forall(stops, stop -> {is_known}) THEN 'unknown_airport'
        WHEN array_size(filter(stops, {is_out_of_order})) > 0 THEN 'time_order' END"""
    return requests.selectExpr("*", f"IF({among}, {rejection}, NULL) AS rejection")


def any_leg_field(stops: str, predicate: Callable[[str], str]) -> str:
    """Build SQL to check if any leg field matches ``predicate``. No leg uses the first landing or the last takeoff."""
    airport, takeoff, landing = (
        predicate(f"stop.{field}")
        for field in ("airport", "takeoff_time", "landing_time")
    )
    condition = f"{airport} OR (i < array_size({stops}) - 1 AND {takeoff}) OR (i > 0 AND {landing})"
    return f"array_size(filter({stops}, (stop, i) -> {condition})) > 0"


def find_unknown_codes(itineraries: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the codes used by legs but missing from ``airports``, with counts of the affected legs and requests."""
    endpoints = split_legs(itineraries).selectExpr(
        "seq",
        "stack(2, takeoff_location, 1, 0, landing_location, 0, 1) AS (code, takeoffs, landings)",
    )
    unmatched = endpoints.filter("code IS NOT NULL").join(
        airports.selectExpr("iatacode AS code"), "code", "left_anti"
    )
    return aggregate_by(
        unmatched,
        ["code"],
        takeoffs="sum(takeoffs)",
        landings="sum(landings)",
        requests="count(DISTINCT seq)",
        first_seq="min(seq)",
    )


def _with_validation_error(legs: DataFrame, airports: DataFrame) -> DataFrame:
    """Add ``fault``: the index in ``_VALIDATION_RULES`` of the first rule the leg violates, or null."""
    for join_key in LINK:
        legs = legs.join(
            airports.selectExpr(f"iatacode AS {join_key}", f"true AS {join_key}_known"),
            join_key,
            "left",
        )
    cases = " ".join(
        f"WHEN {condition} THEN {index}"
        for index, condition in enumerate(_VALIDATION_RULES.values())
    )
    return legs.selectExpr("*", f"CASE {cases} END AS fault")
