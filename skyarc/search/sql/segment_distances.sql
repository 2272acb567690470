WITH routes AS @route_paths(segments),
pairs AS (
    SELECT probe.seq AS probe, own.a, own.b, other.a AS c, other.b AS d, other.airport_a, other.airport_b
    FROM segment_probes AS probe
    JOIN @routed(segments) USING (segment_id)
    JOIN routes AS own USING (airport_a, airport_b), routes AS other
), asked AS (
    SELECT probe.seq AS probe, leg.* FROM segment_probes AS probe, @routed(segments) AS leg
)
SELECT probe AS seq, segment_id, flight_id, takeoff_location, takeoff_time, landing_location, landing_time,
    round_even(metres, 0)::BIGINT AS distance_m
FROM asked
LEFT JOIN @separation(pairs) USING (probe, airport_a, airport_b)
