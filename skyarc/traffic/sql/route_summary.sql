SELECT airport_a, airport_b, count(*) AS segments, count(*) FILTER (takeoff_location = airport_a) AS from_a,
    count(DISTINCT flight_id) AS flights, min(takeoff_time) AS first_takeoff, max(takeoff_time) AS last_takeoff,
    median(micros) / 1e6 AS median_s, round_even(min(length_m), 0)::BIGINT AS length_m
FROM @routed(segments)
LEFT JOIN @route_paths(segments) USING (airport_a, airport_b)
GROUP BY airport_a, airport_b
