"""Declared schemas of the input and stored tables, and the column groups that jobs share."""

SEGMENTS = (
    "segment_id BIGINT, flight_id BIGINT, takeoff_location STRING, takeoff_time TIMESTAMP, "
    "landing_location STRING, landing_time TIMESTAMP, seq BIGINT, leg_no INT"
)
AIRPORTS = (
    "iatacode STRING, name STRING, country STRING, latitude DOUBLE, longitude DOUBLE"
)
CITIES = (
    "name STRING, province STRING, country STRING, latitude DOUBLE, longitude DOUBLE"
)
ITINERARIES = (
    "seq BIGINT, flight_id BIGINT, "
    "stops ARRAY<STRUCT<airport: STRING, takeoff_time: TIMESTAMP, landing_time: TIMESTAMP>>"
)
REQUEST_LOG = "seq BIGINT, file_name STRING, line STRING"

ROUTES = "airport_a STRING, airport_b STRING, segments BIGINT, first_seq BIGINT, first_batch BIGINT"
TOUCHES = "airport_a STRING, airport_b STRING, other_a STRING, other_b STRING"
QUARANTINE = "seq BIGINT, file_name STRING, line_no BIGINT, reason STRING, line STRING"
OUTCOMES = "seq BIGINT, status STRING, items BIGINT, stored BIGINT"
ANSWER_ITEMS = (
    "seq BIGINT, rank BIGINT, function_name STRING, "
    "flight_id BIGINT, takeoff_location STRING, landing_location STRING, takeoff_time TIMESTAMP, "
    "name STRING, province STRING, country STRING, mdist BIGINT"
)

# Schemas of the tables in a data directory, by table name.
TABLES = {
    "segments": SEGMENTS,
    "airports": AIRPORTS,
    "cities": CITIES,
    "itineraries": ITINERARIES,
    "request_log": REQUEST_LOG,
    "crossing_probes": "seq BIGINT, flight_id BIGINT",
    "segment_probes": "seq BIGINT, segment_id BIGINT",
    "corridor_probes": "seq BIGINT, flight_id BIGINT, dist_km INT",
    "airport_probes": "seq BIGINT, iatacode STRING, n INT",
    "city_probes": "seq BIGINT, name STRING, province STRING, country STRING, n INT, dist_km INT",
    "path_probes": (
        "seq BIGINT, takeoff_longitude DOUBLE, takeoff_latitude DOUBLE, "
        "landing_longitude DOUBLE, landing_latitude DOUBLE, dist_km INT"
    ),
}

# Key columns for a city, an unordered airport pair, a directed airport pair and a physical leg.
CITY = ["name", "province", "country"]
ROUTE = ["airport_a", "airport_b"]
LINK = ["takeoff_location", "landing_location"]
LEG = ["takeoff_location", "takeoff_time", "landing_location", "landing_time"]
