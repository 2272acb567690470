WITH own AS (
    SELECT DISTINCT probe.seq, dist_km * 1e3 AS radius, routes.*
    FROM corridor_probes AS probe
    JOIN @routed(segments) USING (flight_id)
    JOIN @route_paths(segments) AS routes USING (airport_a, airport_b)
)
SELECT seq, name, province, country, round_even(min(metres), 0)::BIGINT AS distance_m
FROM @city_passes(own)
GROUP BY seq, name, province, country
