"""Replay a request log line by line in plain Python, as a reference implementation for the set-based jobs."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from itertools import pairwise

import numpy as np

from tests.support import geometry

REJECTION_REASONS = [
    "bad_json",
    "missing_field",
    "bad_value",
    "unknown_airport",
    "time_order",
    "ambiguous_city",
]
QUERY_PARAMS = {
    "list_flights": ["id"],
    "list_cities": ["id", "dist"],
    "list_airport": ["iatacode", "n"],
    "list_city": ["name", "prov", "country", "n", "dist"],
}
RESPONSE_KEYS = {
    "list_flights": ["rid", "from", "to", "takeoff_time"],
    "list_cities": ["name", "prov", "country"],
    "list_airport": ["id"],
    "list_city": ["rid", "mdist"],
}
CITY_KEY = ("name", "province", "country")


@dataclass
class RequestOutcome:
    """The result of processing one request log line."""

    row: dict
    function: str | None = None
    reason: str | None = None
    arguments: list = field(default_factory=list)
    legs: list[dict] = field(default_factory=list)
    items: list[dict] = field(default_factory=list)

    @property
    def status(self) -> str:
        return "ERROR" if self.reason else "OK"

    @property
    def response(self) -> str:
        items = [
            dict(
                zip(RESPONSE_KEYS[self.function], map(_serialize_value, item.values()))
            )
            for item in self.items
        ]
        body = {"status": "ERROR"} if self.reason else {"status": "OK", "data": items}
        return json.dumps(body, separators=(",", ":"), ensure_ascii=False)


def decode(line: str) -> dict | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        value = json.loads(line, parse_float=Decimal, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def as_text(value: object) -> str | None:
    return value if isinstance(value, str) else None


def as_integer(value: object) -> int | None:
    if type(value) not in (int, Decimal) and not re.fullmatch(
        r"[+-]?[0-9]+", as_text(value) or ""
    ):
        return None
    number = int(Decimal(value).to_integral_value(ROUND_HALF_UP))
    return number if -(2**63) <= number < 2**63 else None


def as_instant(value: object) -> datetime | None:
    timestamp_pattern = (
        r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d(:\d\d)?)?"
    )
    if not re.fullmatch(timestamp_pattern, as_text(value) or "", re.ASCII):
        return None
    try:
        timestamp = datetime.fromisoformat(value)
    except ValueError:
        return None
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def matches_like(pattern: str | None, text: str | None) -> bool:
    return (
        pattern is not None
        and text is not None
        and bool(_compile_like_pattern(pattern).fullmatch(text))
    )


@cache
def _compile_like_pattern(pattern: str) -> re.Pattern:
    token_to_regex = {"%": ".*", "_": ".", "\\": "(?!)"}
    return re.compile(
        "".join(
            token_to_regex.get(token) or re.escape(token[-1])
            for token in re.findall(r"\\?.", pattern, re.S)
        ),
        re.S,
    )


def _serialize_value(value: object) -> str | None:
    if isinstance(value, datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S.%f").rstrip("0").rstrip(".") + "+00"
    return None if value is None else str(value)


def _nulls_last_key(*values: object) -> list:
    return [(value is None, value) for value in values]


def _latest_takeoff_first_key(leg: dict) -> list:
    return [
        datetime.max.replace(tzinfo=UTC) - leg["takeoff_time"],
        *_nulls_last_key(leg["flight_id"]),
    ]


class ReferenceModel:
    def __init__(self, airports: list[dict], cities: list[dict]):
        self.airports = geometry.build_airport_vectors(airports)
        self.cities = [
            {
                **city,
                "point": geometry.to_unit_vector(city["latitude"], city["longitude"]),
            }
            for city in cities
        ]
        self.legs_by_link: dict[tuple[str, str], list[dict]] = defaultdict(list)

    def run(self, row: dict) -> RequestOutcome:
        request = decode(row["line"])
        if request is None:
            return RequestOutcome(row, reason="bad_json")
        errors = set()

        def parse_field(record: object, key: str, parser, nullable: bool):
            if (
                not isinstance(record, dict)
                or key not in record
                or record[key] is None
                and not nullable
            ):
                return errors.add("missing_field")
            value = parser(record[key])
            if (
                value is None
                and record[key] is not None
                or key == "n"
                and (value or 0) < 0
            ):
                errors.add("bad_value")
            return value

        function = parse_field(request, "function", as_text, True)
        params = parse_field(request, "params", lambda value: value, True)
        if function is None:
            errors.add("bad_value")
        arguments = [
            parse_field(
                params, key, as_integer if key in ("id", "n", "dist") else as_text, True
            )
            for key in QUERY_PARAMS.get(function, [])
        ]
        if function == "list_city" and len(self._cities_like(*arguments[:3])) > 1:
            errors.add("ambiguous_city")

        stops = (
            parse_field(params, "airports", lambda value: value, True)
            if function == "flight"
            else []
        )
        if not isinstance(stops, list):
            errors.add("bad_value")
        legs = [
            {
                "leg_no": leg_no,
                "flight_id": parse_field(params, "id", as_integer, True),
                "takeoff_location": parse_field(origin, "airport", as_text, False),
                "takeoff_time": parse_field(origin, "takeoff_time", as_instant, False),
                "landing_location": parse_field(destination, "airport", as_text, False),
                "landing_time": parse_field(
                    destination, "landing_time", as_instant, False
                ),
            }
            for leg_no, (origin, destination) in enumerate(
                pairwise(stops if isinstance(stops, list) else [])
            )
        ]
        if any(
            leg[column] not in self.airports
            for leg in legs
            for column in ("takeoff_location", "landing_location")
        ):
            errors.add("unknown_airport")
        if not errors and any(
            leg["takeoff_time"] >= leg["landing_time"] for leg in legs
        ):
            errors.add("time_order")
        if errors:
            return RequestOutcome(
                row, function, min(errors, key=REJECTION_REASONS.index)
            )

        for leg in legs:
            self.legs_by_link[leg["takeoff_location"], leg["landing_location"]].append(
                leg
            )
        return self.answered(RequestOutcome(row, function, None, arguments, legs))

    def answered(self, outcome: RequestOutcome) -> RequestOutcome:
        """Return a copy of a valid request's outcome, with query results computed from the current state."""
        return replace(
            outcome,
            items=(
                getattr(self, outcome.function)(*outcome.arguments)
                if outcome.function in QUERY_PARAMS
                else []
            ),
        )

    def list_flights(self, flight_id: int | None) -> list[dict]:
        links, starts, ends = self._paths()
        intersection_mask = np.zeros(len(links), bool)
        for a, b in zip(*self._paths(flight_id)[1:]) if flight_id is not None else ():
            intersection_mask |= geometry.paths_intersect(a, b, starts, ends)
        columns = ("flight_id", "takeoff_location", "landing_location", "takeoff_time")
        legs = (
            leg
            for link, intersects in zip(links, intersection_mask)
            if intersects
            for leg in self.legs_by_link[link]
        )
        distinct_rows = {
            tuple(leg[column] for column in columns)
            for leg in legs
            if leg["flight_id"] != flight_id
        }
        items = [dict(zip(columns, values)) for values in distinct_rows]
        return sorted(
            items,
            key=lambda leg: [
                *_latest_takeoff_first_key(leg),
                leg["takeoff_location"],
                leg["landing_location"],
            ],
        )

    def list_cities(self, flight_id: int | None, dist_km: int | None) -> list[dict]:
        if flight_id is None or dist_km is None:
            return []
        geocoded_cities = [city for city in self.cities if city["point"] is not None]
        distances = geometry.point_to_path_distance(
            np.array([city["point"] for city in geocoded_cities])[:, None],
            *self._paths(flight_id)[1:],
        )
        nearby_city_keys = {
            tuple(city[key] for key in CITY_KEY)
            for city, within_radius in zip(
                geocoded_cities, (distances < dist_km * 1000.0).any(axis=1)
            )
            if within_radius
        }
        return [
            dict(zip(CITY_KEY, key))
            for key in sorted(nearby_city_keys, key=lambda key: _nulls_last_key(*key))
        ]

    def list_airport(self, pattern: str | None, n: int | None) -> list[dict]:
        codes = {code for code in self.airports if matches_like(pattern, code)}
        legs = [
            leg
            for link, legs in self.legs_by_link.items()
            if link[0] in codes
            for leg in legs
        ]
        return [
            {"flight_id": leg["flight_id"]}
            for leg in sorted(legs, key=_latest_takeoff_first_key)[:n]
        ]

    def list_city(
        self,
        name: str | None,
        province: str | None,
        country: str | None,
        n: int | None,
        dist_km: int | None,
    ):
        matched_cities = self._cities_like(name, province, country)
        if not matched_cities or matched_cities[0]["point"] is None or dist_km is None:
            return []
        links, starts, ends = self._paths()
        candidates_by_flight = defaultdict(list)
        for link, distance_m in zip(
            links,
            geometry.point_to_path_distance(matched_cities[0]["point"], starts, ends),
        ):
            for leg in (
                self.legs_by_link[link] if distance_m < dist_km * 1000.0 + 1 else ()
            ):
                candidates_by_flight[leg["flight_id"]].append(
                    (float(distance_m), leg["takeoff_time"])
                )
        flights = []
        for flight_id, candidates in candidates_by_flight.items():
            min_distance_m = min(candidates)[0]
            takeoff_time = min(
                takeoff
                for distance_m, takeoff in candidates
                if distance_m <= min_distance_m + 0.001
            )
            if min_distance_m < dist_km * 1000:
                flights.append(
                    {
                        "flight_id": flight_id,
                        "takeoff_time": takeoff_time,
                        "mdist": round(min_distance_m / 1000),
                    }
                )
        return [
            {key: flight[key] for key in ("flight_id", "mdist")}
            for flight in sorted(flights, key=_latest_takeoff_first_key)[:n]
        ]

    def _cities_like(self, *patterns: str | None) -> list[dict]:
        return [
            city
            for city in self.cities
            if all(
                matches_like(pattern, city[key])
                for pattern, key in zip(patterns, CITY_KEY)
            )
        ]

    def _paths(
        self, flight_id: int | None = None
    ) -> tuple[list, np.ndarray, np.ndarray]:
        """Return the links with a valid path and their start and end vectors, optionally filtered to one flight."""
        links = [
            link
            for link, legs in self.legs_by_link.items()
            if flight_id is None or any(leg["flight_id"] == flight_id for leg in legs)
            if geometry.has_path(self.airports[link[0]], self.airports[link[1]])
        ]
        starts, ends = (
            np.array([self.airports[link[endpoint]] for link in links]).reshape(-1, 3)
            for endpoint in (0, 1)
        )
        return links, starts, ends
