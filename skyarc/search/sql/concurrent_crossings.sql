WITH routes AS @route_paths(segments),
own AS (
    SELECT probe.seq, flight_id AS own_id, segment_id AS own_segment, takeoff_time AS leaves, landing_time AS lands,
        routes.*
    FROM crossing_probes AS probe
    JOIN @routed(segments) USING (flight_id)
    JOIN routes USING (airport_a, airport_b)
)
SELECT touch.seq, segment_id, flight_id, count(*) AS own_legs, min(own_segment) AS first_own_segment_id
FROM @touches(own, routes) AS touch
JOIN @routed(segments) AS leg ON leg.airport_a = other_a AND leg.airport_b = other_b
WHERE flight_id IS DISTINCT FROM own_id AND takeoff_time < lands AND leaves < landing_time
GROUP BY ALL
