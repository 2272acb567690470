WITH routes AS @route_paths(segments),
legs AS (SELECT DISTINCT flight_id, airport_a, airport_b, takeoff_location, takeoff_time FROM @routed(segments)),
reached AS (
    SELECT DISTINCT flight_id, other_a AS airport_a, other_b AS airport_b
    FROM (SELECT DISTINCT flight_id, airport_a, airport_b FROM legs)
    JOIN @touches(routes, routes) USING (airport_a, airport_b)
), counted AS (
    SELECT flight_id, sum(everyone - coalesce(own, 0)) AS crossings
    FROM reached
    JOIN (SELECT airport_a, airport_b, count(*) AS everyone FROM legs GROUP BY ALL) USING (airport_a, airport_b)
    LEFT JOIN (SELECT flight_id, airport_a, airport_b, count(*) AS own FROM legs GROUP BY ALL)
        USING (flight_id, airport_a, airport_b)
    GROUP BY flight_id
)
SELECT flight_id, legs, coalesce(crossings, 0)::BIGINT AS crossings
FROM (SELECT flight_id, count(*) AS legs FROM segments WHERE flight_id IS NOT NULL GROUP BY flight_id)
LEFT JOIN counted USING (flight_id)
