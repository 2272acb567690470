"""Tests that row-level request validation matches per-leg validation. Airport codes and flights are synthetic."""

from datetime import UTC, datetime
from itertools import pairwise, product

import pytest

from skyarc import schemas
from skyarc.ingest.itineraries import with_rejection

SPECIAL_CHARS_CODE = "o'\\${é} "
EARLY, LATE = (datetime(2024, 3, 1, hour, tzinfo=UTC) for hour in (8, 9))
TIMES = [(EARLY, LATE), (LATE, LATE), (EARLY, None), (None, LATE)]
STOPS = [
    None,
    *(
        (code, *times)
        for code, times in product(["AAA", SPECIAL_CHARS_CODE, "aaa", None], TIMES)
    ),
]


def verdict(stops: tuple | None, airport_codes: list[str]) -> str | None:
    if stops is None:
        return "missing_field"
    normalized_stops = [stop or (None, None, None) for stop in stops]
    legs = [
        (origin, dest, takeoff, landing)
        for (origin, takeoff, _), (dest, _, landing) in pairwise(normalized_stops)
    ]
    rejection_rules = {
        "missing_field": lambda leg: None in leg,
        "unknown_airport": lambda leg: not set(leg[:2]) <= set(airport_codes),
        "time_order": lambda leg: leg[2] >= leg[3],
    }
    return next(
        (
            reason
            for reason, predicate in rejection_rules.items()
            if any(map(predicate, legs))
        ),
        None,
    )


@pytest.mark.parametrize(
    "codes", [["AAA", SPECIAL_CHARS_CODE], []], ids=["two airports", "none"]
)
def test_rejection_matches_reference_for_all_itineraries_up_to_three_stops(
    spark, any_limits, codes
):
    cases = [
        None,
        *(stops for length in range(4) for stops in product(STOPS, repeat=length)),
    ]
    itineraries_df = spark.createDataFrame(
        [(seq, None, stops) for seq, stops in enumerate(cases)], schemas.ITINERARIES
    )
    airports_df = spark.createDataFrame(list(zip(codes)), "iatacode string")
    actual = (
        with_rejection(itineraries_df, airports_df, among="seq % 7 < 6")
        .select("seq", "rejection")
        .collect()
    )
    assert sorted(actual) == [
        (seq, verdict(stops, codes) if seq % 7 < 6 else None)
        for seq, stops in enumerate(cases)
    ]
