WITH busy AS (
    SELECT iatacode, p, count(*) AS departures
    FROM @points(airports)
    JOIN segments ON takeoff_location = iatacode
    GROUP BY ALL
), pairs AS (
    SELECT city.*, iatacode, departures, busy.p AS a, busy.p AS b FROM @points(cities) AS city, busy
), measured AS (
    SELECT name, province, country, iatacode, departures, round_even(min(metres), 0)::BIGINT AS distance_m
    FROM @approach(pairs)
    GROUP BY name, province, country, iatacode, departures
)
SELECT name, province, country,
    row_number() OVER (PARTITION BY name, province, country ORDER BY distance_m, iatacode) AS rank,
    iatacode, distance_m, departures
FROM measured
QUALIFY rank <= 3
