SELECT flight_id,
    first(takeoff_location ORDER BY takeoff_time, segment_id) AS origin,
    last(landing_location ORDER BY takeoff_time, segment_id) AS destination,
    min(takeoff_time) AS first_takeoff, max(landing_time) AS last_landing,
    count(*) AS legs, count(DISTINCT seq) AS requests, sum(micros) / 1e6 AS airborne_s,
    IF(count(length_m) = count(*), sum(length_m) / 1000, NULL) AS flown_km
FROM @routed(segments)
LEFT JOIN @route_paths(segments) USING (airport_a, airport_b)
WHERE flight_id IS NOT NULL
GROUP BY flight_id
