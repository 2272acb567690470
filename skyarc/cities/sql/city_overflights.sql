WITH routes AS (SELECT *, 50e3 AS radius FROM @route_paths(segments)),
passes AS (
    SELECT name, province, country, segment_id, flight_id, takeoff_time, [airport_a, airport_b] AS route
    FROM @city_passes(routes)
    JOIN @routed(segments) USING (airport_a, airport_b)
    UNION ALL BY NAME
    SELECT name, province, country FROM cities
)
SELECT name, province, country, count(segment_id) AS segments, count(DISTINCT flight_id) AS flights,
    count(DISTINCT route) AS routes, max(takeoff_time) AS last_takeoff
FROM passes
GROUP BY ALL
