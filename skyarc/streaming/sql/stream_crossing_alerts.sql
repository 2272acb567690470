WITH filed AS @accepted_legs, filed_routes AS @route_paths(filed),
watched AS (
    SELECT DISTINCT flight_id AS watched_flight_id, routes.*
    FROM crossing_probes
    JOIN @routed(segments) USING (flight_id)
    JOIN @route_paths(segments) AS routes USING (airport_a, airport_b)
)
SELECT DISTINCT watched_flight_id, seq, leg_no, flight_id, takeoff_location, landing_location, takeoff_time
FROM @touches(watched, filed_routes)
JOIN @routed(filed) AS leg ON leg.airport_a = other_a AND leg.airport_b = other_b
WHERE flight_id IS DISTINCT FROM watched_flight_id
