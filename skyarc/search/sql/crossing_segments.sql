WITH routes AS @route_paths(segments),
own AS (
    SELECT DISTINCT probe.seq, probe.flight_id AS own_id, routes.*
    FROM crossing_probes AS probe
    JOIN @routed(segments) USING (flight_id)
    JOIN routes USING (airport_a, airport_b)
), legs AS (
    SELECT DISTINCT touch.seq, flight_id, takeoff_location, landing_location, takeoff_time
    FROM @touches(own, routes) AS touch
    JOIN @routed(segments) AS leg ON leg.airport_a = other_a AND leg.airport_b = other_b
    WHERE flight_id IS DISTINCT FROM own_id
)
SELECT seq,
    row_number() OVER (PARTITION BY seq ORDER BY takeoff_time DESC, flight_id, takeoff_location, landing_location)
        AS rank,
    * EXCLUDE (seq)
FROM legs
