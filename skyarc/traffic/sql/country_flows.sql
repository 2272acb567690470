WITH flows AS (
    SELECT takeoff.country AS from_country, landing.country AS to_country, flight_id, length_m
    FROM @routed(segments)
    LEFT JOIN @route_paths(segments) USING (airport_a, airport_b)
    LEFT JOIN airports AS takeoff ON takeoff.iatacode = takeoff_location
    LEFT JOIN airports AS landing ON landing.iatacode = landing_location
)
SELECT CASE grouping(from_country, to_country) WHEN 0 THEN 'pair' WHEN 1 THEN 'origin' ELSE 'total' END AS level,
    from_country, to_country, count(*) AS segments, count(DISTINCT flight_id) AS flights,
    coalesce(sum(length_m), 0) / 1000 AS flown_km
FROM flows
GROUP BY ROLLUP (from_country, to_country)
