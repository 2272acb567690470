WITH own AS (
    SELECT DISTINCT probe.seq, dist_km * 1e3 AS radius, routes.*
    FROM corridor_probes AS probe
    JOIN @routed(segments) USING (flight_id)
    JOIN @route_paths(segments) AS routes USING (airport_a, airport_b)
)
SELECT seq, row_number() OVER (PARTITION BY seq ORDER BY name, province, country) AS rank, name, province, country
FROM (SELECT DISTINCT seq, name, province, country FROM @city_passes(own))
