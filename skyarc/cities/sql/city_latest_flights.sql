WITH routes AS (SELECT *, 100001 AS radius FROM @route_paths(segments)),
passes AS (
    SELECT name, province, country, flight_id, takeoff_time, metres,
        min(metres) OVER (PARTITION BY flight_id, name, province, country) AS least_m
    FROM @city_passes(routes)
    JOIN @routed(segments) USING (airport_a, airport_b)
), dated AS (
    SELECT name, province, country, flight_id, least_m, min(takeoff_time) AS takeoff_time
    FROM passes
    WHERE least_m < 100000 AND metres <= least_m + 0.001
    GROUP BY ALL
)
SELECT name, province, country,
    row_number() OVER (PARTITION BY name, province, country ORDER BY takeoff_time DESC, flight_id) AS rank,
    flight_id, takeoff_time, round_even(least_m / 1000, 0)::BIGINT AS mdist
FROM dated
QUALIFY rank <= 3
