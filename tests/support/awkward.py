"""Small input tables covering edge cases. All data is synthetic, including the malformed lines.

The data is skewed: one flight id, airport, request and set of duplicates each account for a large share of segments.
"""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, datetime, timedelta, timezone
from itertools import count, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

HOT_FLIGHT = 7
COPIED_FLIGHT = 8
LONG_FLIGHT = 9
EQUATOR_FLIGHT = 10

# Code, country, latitude, longitude.
AIRPORTS = [
    ("HUB", "AA", 48.3, 11.7),
    ("TWN", "AA", 48.3, 11.7),
    ("NOR", "AA", 53.6, 10.1),
    ("SOU", "BB", 41.8, 12.3),
    ("WES", "BB", 49.1, 2.6),
    ("EAS", "CC", 50.2, 19.9),
    ("MID", None, 46.2, 6.1),
    ("FAR", "DD", 40.6, -73.8),
    ("EQA", "EE", 0.0, 0.0),
    ("EQB", "EE", 0.0, 10.0),
    ("EQC", "EE", 0.0, 5.0),
    ("EQD", "EE", 0.0, 15.0),
    ("EQE", "EE", 0.0, 11.0),
    ("TCH", "EE", 0.000004, 3.0),
    ("MIS", "EE", 0.000006, 4.0),
    ("UPP", "EE", 6.1, 3.3),
    ("LOW", "FF", -5.3, 7.9),
    ("ANT", "GG", 0.0, 180.0),
    ("DLW", "GG", 10.2, 170.3),
    ("DLE", "GG", -8.1, -171.4),
    ("DLN", "GG", 12.0, -180.0),
    ("DLS", "GG", -12.0, 540.0),
    ("PLA", "HH", 80.0, 0.0),
    ("PLB", "HH", 100.0, 0.0),
    ("NUL", "AA", None, 3.0),
    ("NAN", "BB", math.nan, 3.0),
    ("A%B", "CC", 51.1, 15.2),
    ("ISA", "II", -40.2, 60.1),
    ("ISB", "II", -42.7, 63.5),
    ("ONE", "II", -45.1, 58.3),
    ("TWO", "II", -47.4, 55.2),
    ("IDL", "JJ", 30.0, -40.0),
]
MAINLAND_CODES = ["HUB"] * 6 + [
    "TWN",
    "NOR",
    "SOU",
    "WES",
    "EAS",
    "MID",
    "FAR",
    "NUL",
    "NAN",
    "A%B",
    "PLA",
    "UPP",
]
# Legs along the equator, over the antimeridian and the pole, and among islands joined by a one-way link.
EDGE_CASE_ROUTES = """
    EQC-EQD EQE-EQD TCH-UPP MIS-UPP UPP-LOW EQA-ANT DLW-DLE DLN-DLS PLA-PLB EQC-EQC
    ISA-ISB ISB-ISA ISB-ONE ONE-TWO TWO-ONE
"""

CITIES = [
    ("Hubton", "North", "AA", 48.31, 11.72),
    ("hubton", "North", "AA", 48.1, 11.5),
    ("Hubton ", "North", "AA", 48.3, 11.7),
    ("Twice", "North", "AA", 50.9, 10.95),
    ("Twice", "North", "AA", 50.9, 10.95),
    ("Split", "South", "BB", 45.0, 12.05),
    ("Split", "South", "BB", 48.8, 7.1),
    (None, "South", "BB", 43.0, 12.2),
    (None, None, None, 49.3, 15.8),
    ('Quo"te, 100%', "Ea_st\\", "CC", 49.9, 18.0),
    ("Zürich", "West", "KK", 47.4, 8.5),
    ("Zürich", "West", "KK", 47.37, 8.55),
    ("\U00020bb7\t野", "West", "KK", 47.9, 10.3),
    ("～wave", "West", "KK", 47.95, 10.4),
    ("Equator", "Line", "EE", 0.05, 7.0),
    ("Dateline", "Line", "GG", 1.0, -180.0),
    ("Pole", "Ice", "HH", 90.0, 0.0),
    ("Lonely", "Ocean", "ZZ", -60.0, -120.0),
    ("Nowhere", "Ocean", "ZZ", None, None),
    ("Endless", "Ocean", "ZZ", math.inf, 1.0),
]

AIRPORT_PATTERNS = ["HUB"] * 6 + ["%", "_O_", "E%", "%A", "hub", "HUB ", "", None]
AIRPORT_PATTERNS += ["A\\%B", "A%B", "\\HUB", "HU\\", "%%U%%", "...", "NOR"]
CITY_PATTERNS = [("Hubton", "North", "AA")] * 4 + [
    ("Hubton_", "%", "%"),
    ("Twice", "North", "AA"),
    ("%", "%", "%"),
    ("%", "South", None),
    ('Quo"te, 100\\%', "Ea\\_st\\\\", "CC"),
    ("Z_rich", "West", "__"),
    ("\U00020bb7%", "%", "%"),
    ("_\t_", "West", "KK"),
    ("Equator", "Line", "EE"),
    ("Pole", "Ice", "H%"),
    ("Lonely", "Ocean", "ZZ"),
    ("Nowhere", "Ocean", "ZZ"),
    ("Endless", "Ocean", "ZZ"),
    ("Hubton\\", "North", "AA"),
]
LIMITS = [1, 1, 2, 3, 5, 40, 0, -1, None, 2**31 - 1]
RADII = [5, 50, 50, 100, 250, 600, 2500, 75_000_000, 0, -50, None]

_VALID_STOPS_JSON = '{"airport":"HUB","takeoff_time":"2024-04-30 08:00:00"},{"airport":"NOR","landing_time":"2024-04-30 09:00:00"}'
EDGE_CASE_LINES = [
    "",
    "  ",
    "null",
    "[]",
    "{}",
    '{"function":"ping","params":{}} trailing',
    '{"function":"ping","params":{}}]',
    '{"function":"ping","params":{}},{"a":1}',
    '[{"function":"ping","params":{}}]',
    "{'function':'ping','params':{}}",
    '{"function":"ping","params":{"a":NaN}}',
    '{"function":"ping","params":{"a":01}}',
    '{"function":"ping","params":{},}',
    '{"function":"ping","params":{"a":"tab\there"}}',
    '{"function":"flight","params":{"id":1,"airp',
    ' {"params" : 5, "function" : "p\\u0069ng", "extra": [1]} ',
    '{"function":"ping"}',
    '{"function":null,"params":{}}',
    '{"Function":"ping","params":{}}',
    '{"function":"list_airport","params":{"iatacode":"NOR","n":9,"n":"+02"}}',
    '{"function":"list_airport","params":{"iatacode":"HUB","n":2.5}}',
    '{"function":"list_airport","params":{"iatacode":"HUB","n":-0.4}}',
    '{"function":"list_airport","params":{"iatacode":"HUB","n":-0.5}}',
    '{"function":"list_airport","params":{"iatacode":"HUB","n":3e0}}',
    '{"function":"list_airport","params":{"iatacode":"HUB","n":1e300}}',
    '{"function":"list_airport","params":{"iatacode":"HUB","n":1e-999999}}',
    '{"function":"list_airport","params":{"iatacode":"NOR","n":0.49999999999999999999e0}}',
    '{"function":"list_airport","params":{"iatacode":"NOR","n":7e0,"n": 9.223372036854775807e18 }}',
    '{"params":{"id":1e0},"function":"list_flights","é":"🙂","params":{"id":1234567890123456789e0}}',
    *['\ufeff{"function":"ping","params":{}}'] * 40,
    '{"function":"list_airport","params":{"iatacode":"HUB","n":9223372036854775807}}',
    '{"function":"list_airport","params":{"iatacode":"HUB","n":9223372036854775808}}',
    '{"function":"list_airport","params":{"iatacode":"HUB","n":"2.0"}}',
    '{"function":"list_airport","params":{"iatacode":"HUB","n":" 2"}}',
    '{"function":"list_airport","params":{"iatacode":"HUB","n":true}}',
    '{"function":"list_airport","params":{"iatacode":"HUB","n":[2]}}',
    '{"function":"list_airport","params":{"iatacode":7,"n":2}}',
    '{"function":"list_airport","params":{"iatacode":7}}',
    '{"function":"list_airport","params":null}',
    '{"function":"list_cities","params":{"id":7,"dist":9223372036854775807,"n":-1}}',
    '{"function":"flight","params":{"airports":[]}}',
    '{"function":"flight","params":{"id":"x","airports":[{"airport":"???"}]}}',
    '{"function":"flight","params":{"id":1,"airports":null}}',
    '{"function":"flight","params":{"airports":{"0":1}}}',
    '{"function":"flight","params":{"id":1}}',
    '{"function":"flight","params":{"airports":[' + _VALID_STOPS_JSON + "]}}",
    '{"function":"flight","params":{"id":1,"airports":['
    + _VALID_STOPS_JSON
    + ",null]}}",
    '{"function":"flight","params":{"id":1,"airports":[5,' + _VALID_STOPS_JSON + "]}}",
    *(
        '{"function":"flight","params":{"id":-3.5,"airports":['
        + _VALID_STOPS_JSON.replace(old, new)
        + "]}}"
        for old, new in [
            ('"HUB",', '"HUB","landing_time":"unused",'),
            ('"HUB"', '"hub"'),
            ('"HUB"', "12"),
            ("04-30 08", "02-30 08"),
            ("08:00:00", "08:00"),
            ("08:00:00", "08:00:60"),
            ("08:00:00", "08:00:00 +01"),
            ("08:00:00", "08:00:00+01Z"),
            ("08:00:00", "08:00:00ZZ"),
            ("08:00:00", "09:00:00"),
            ("08:00:00", "08:59:59.999999"),
            ("08:00:00", "05:00:00.25-03:30"),
            ('"2024-04-30 08:00:00"', "1714464000"),
        ]
    ),
]

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_COLUMN_TYPES = {
    **dict.fromkeys(["seq", "segment_id", "flight_id"], pa.int64()),
    **dict.fromkeys(["leg_no", "n", "dist_km"], pa.int32()),
    **dict.fromkeys(["takeoff_time", "landing_time"], _TIMESTAMP_TYPE),
    "stops": pa.list_(
        pa.struct(
            {
                "airport": pa.string(),
                "takeoff_time": _TIMESTAMP_TYPE,
                "landing_time": _TIMESTAMP_TYPE,
            }
        )
    ),
}


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    flights = _generate_flights(rng)
    seqs = sorted(rng.sample(range(-50, 5000), len(flights)))
    segment_ids = iter(rng.sample(range(-100, 9000), 2000))
    segments = [
        (
            next(segment_ids),
            flight_id,
            origin["airport"],
            origin["takeoff_time"],
            destination["airport"],
            destination["landing_time"],
            seq,
            leg_no,
        )
        for seq, (flight_id, stops) in zip(seqs, flights)
        for leg_no, (origin, destination) in enumerate(pairwise(stops))
        if flight_id != LONG_FLIGHT or leg_no % 17
    ]
    segments += [(next(segment_ids), *row[1:]) for row in rng.sample(segments, 8)]
    rng.shuffle(segments)
    probe_flight_ids = [
        HOT_FLIGHT,
        HOT_FLIGHT,
        COPIED_FLIGHT,
        LONG_FLIGHT,
        EQUATOR_FLIGHT,
        None,
        -1,
        *range(100, 116, 2),
    ]

    def build_probe_table(columns: str, rows: list[tuple]) -> tuple[str, list[tuple]]:
        probe_seqs = rng.sample(sorted({*seqs, *range(-60, 5100, 7)}), len(rows))
        return f"seq {columns}", [(seq, *row) for seq, row in zip(probe_seqs, rows)]

    coordinates = [(row[3], row[2]) for row in AIRPORTS] + [(371.7, 48.3), (30.0, 60.0)]
    planned_paths = [
        (*rng.choice(coordinates), *rng.choice(coordinates), rng.choice(RADII))
        for _ in range(60)
    ]
    tables = {
        "airports": (
            "iatacode name country latitude longitude",
            [(code, code.title(), *rest) for code, *rest in AIRPORTS],
        ),
        "cities": ("name province country latitude longitude", CITIES),
        "segments": (
            "segment_id flight_id takeoff_location takeoff_time landing_location landing_time seq leg_no",
            segments,
        ),
        "itineraries": ("seq flight_id stops", _generate_itineraries(rng, seqs)),
        "request_log": (
            "seq file_name line",
            _generate_request_log(rng, probe_flight_ids),
        ),
        "crossing_probes": build_probe_table(
            "flight_id", [(flight_id,) for flight_id in probe_flight_ids]
        ),
        "segment_probes": build_probe_table(
            "segment_id",
            [
                (None,),
                (-999,),
                *((row[0],) for row in segments if row[1] in (10, 105, 109, 120)),
            ],
        ),
        "corridor_probes": build_probe_table(
            "flight_id dist_km",
            [(rng.choice(probe_flight_ids), rng.choice(RADII)) for _ in range(70)],
        ),
        "airport_probes": build_probe_table(
            "iatacode n",
            [(pattern, rng.choice(LIMITS)) for pattern in AIRPORT_PATTERNS * 12],
        ),
        "city_probes": build_probe_table(
            "name province country n dist_km",
            [
                (*patterns, rng.choice(LIMITS), rng.choice(RADII))
                for patterns in CITY_PATTERNS * 10
            ],
        ),
        "path_probes": build_probe_table(
            "takeoff_longitude takeoff_latitude landing_longitude landing_latitude dist_km",
            [
                *planned_paths,
                (0.0, 0.0, 180.0, 0.0, 100),
                (11.7, 48.3, 371.7, 48.3, 50),
                (1.0, 0.0, 12.0, 0.0, 50),
            ],
        ),
    }
    for name, (columns, rows) in tables.items():
        arrays = {
            column: pa.array(values, _COLUMN_TYPES.get(column))
            for column, values in zip(columns.split(), zip(*rows))
        }
        pq.write_table(pa.table(arrays), output_dir / f"{name}.parquet")


def _generate_stops(rng: random.Random, codes: list[str]) -> list[dict]:
    """Generate stops with coarse-grained timestamps so that ties and exact boundary values are common."""
    current_time = datetime(2024, 4, 26, tzinfo=UTC) + timedelta(
        minutes=15 * rng.randrange(8 * 96)
    )
    stops = []
    for code in codes:
        landing_time = current_time
        current_time += timedelta(
            minutes=rng.choice([0, 30, 45, 45, 240, 360, 375, -15])
        )
        stops.append(
            {
                "airport": code,
                "takeoff_time": current_time,
                "landing_time": landing_time,
            }
        )
        current_time += timedelta(
            minutes=rng.choice([1, 60, 60, 60, 75, 90, 180, 1500]),
            microseconds=rng.choice([0, 0, 0, 250]),
        )
    return stops


def _generate_flights(rng: random.Random) -> list[tuple[int | None, list[dict]]]:
    def generate_mainland_stops(num_stops: int) -> list[dict]:
        return _generate_stops(rng, rng.choices(MAINLAND_CODES, k=num_stops))

    flight_ids = count(100)
    flights = [
        (next(flight_ids), _generate_stops(rng, route.split("-")))
        for route in EDGE_CASE_ROUTES.split() * 2
    ]
    flights += [
        (next(flight_ids), generate_mainland_stops(rng.randint(2, 5)))
        for _ in range(50)
    ]
    flights += [(HOT_FLIGHT, generate_mainland_stops(3)) for _ in range(70)]
    flights += [(None, generate_mainland_stops(2)) for _ in range(30)]
    flights += [(COPIED_FLIGHT, _generate_stops(rng, ["NOR", "SOU"]))] * 40
    flights += [
        (
            next(flight_ids),
            _generate_stops(rng, rng.choice([["WES", "EAS"], ["SOU", "NOR"]])),
        )
        for _ in range(60)
    ]
    flights += [
        (LONG_FLIGHT, generate_mainland_stops(60)),
        (EQUATOR_FLIGHT, _generate_stops(rng, ["EQA", "EQB"])),
    ]
    # A chain of flight ids, each sharing one leg with the next.
    shared_stops = generate_mainland_stops(32)
    flights += [
        (flight_id, shared_stops[k : k + 3])
        for k, flight_id in enumerate(rng.sample(range(500, 600), 30))
    ]
    rng.shuffle(flights)
    return flights


def _generate_itineraries(rng: random.Random, stored_seqs: list[int]) -> list[tuple]:
    requests = _generate_flights(rng) + [
        (1, None),
        (2, []),
        (3, _generate_stops(rng, ["???"])),
    ]
    invalid_overrides = [
        None,
        {"airport": None},
        {"airport": "hub"},
        {"airport": ""},
        {"landing_time": None},
        {"takeoff_time": None},
    ]
    for override in [
        *invalid_overrides,
        {"landing_time": datetime(2020, 1, 1, tzinfo=UTC)},
    ] * 3:
        stops = _generate_stops(rng, rng.choices(MAINLAND_CODES, k=3))
        stop_index = rng.randrange(3)
        stops[stop_index] = override and {**stops[stop_index], **override}
        requests.append((rng.choice([HOT_FLIGHT, 100, None]), stops))
    seqs = rng.sample(
        [*stored_seqs[:20], *range(6000, 6000 + len(requests))], len(requests)
    )
    rows = [(seq, *request) for seq, request in zip(seqs, requests)]
    return rows + rows[-30:] + [rows[0]] * 100


def _generate_request_log(
    rng: random.Random, probe_flight_ids: list[int | None]
) -> list[tuple]:
    def format_timestamp(timestamp: datetime) -> str:
        local_time = timestamp.astimezone(
            timezone(timedelta(minutes=rng.choice([0, 0, 60, -210])))
        )
        return (
            local_time.isoformat(rng.choice(" T"))
            .replace("+00:00", rng.choice(["", "Z"]))
            .replace("+01:00", "+01")
        )

    def encode_request(function: str, **params: object) -> str:
        encoded_params = {
            key: str(value) if type(value) is int and rng.random() < 0.5 else value
            for key, value in params.items()
        }
        return json.dumps(
            {"function": function, "params": encoded_params},
            default=format_timestamp,
            ensure_ascii=rng.random() < 0.5,
        )

    lines = [
        encode_request("flight", id=flight_id, airports=stops)
        for flight_id, stops in _generate_flights(rng)
    ]
    lines += [
        encode_request("list_flights", id=flight_id) for flight_id in probe_flight_ids
    ]
    lines += [
        encode_request("list_cities", id=flight_id, dist=rng.choice(RADII))
        for flight_id in probe_flight_ids * 3
    ]
    lines += [
        encode_request("list_airport", iatacode=pattern, n=rng.choice(LIMITS))
        for pattern in AIRPORT_PATTERNS * 2
    ]
    lines += [
        encode_request(
            "list_city",
            name=name,
            prov=province,
            country=country,
            n=rng.choice(LIMITS),
            dist=rng.choice(RADII),
        )
        for name, province, country in CITY_PATTERNS * 4
    ]
    lines += EDGE_CASE_LINES
    rng.shuffle(lines)
    file_names = ["big.jsonl"] * 10 + [
        "a b+c%20=.jsonl",
        "_under.gz",
        "0042",
        *(f"small-{k}" for k in range(12)),
    ]
    return [
        (3 * index - 9, rng.choice(file_names), line)
        for index, line in enumerate(lines)
    ]
