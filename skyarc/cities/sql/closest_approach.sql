WITH routes AS (SELECT *, 10001 AS radius FROM @route_paths(segments)),
passes AS (
    SELECT *, min(metres) OVER (PARTITION BY flight_id, name, province, country) AS least_m
    FROM @city_passes(routes)
    JOIN @routed(segments) USING (airport_a, airport_b)
)
SELECT flight_id, name, province, country, round_even(least_m, 0)::BIGINT AS distance_m, segment_id, takeoff_time
FROM passes
WHERE least_m < 10000 AND metres <= least_m + 0.001
QUALIFY row_number() OVER (PARTITION BY flight_id, name, province, country ORDER BY takeoff_time, segment_id) = 1
