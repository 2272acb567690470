WITH routes AS (SELECT *, 100e3 AS radius FROM @route_paths(segments)),
passed AS (
    SELECT DISTINCT flight_id, country
    FROM (SELECT DISTINCT airport_a, airport_b, country FROM @city_passes(routes))
    JOIN @routed(segments) USING (airport_a, airport_b)
    WHERE country IS NOT NULL
), stopped AS (
    SELECT DISTINCT flight_id, country, true AS stops
    FROM (SELECT flight_id, unnest([takeoff_location, landing_location]) AS iatacode FROM segments)
    JOIN airports USING (iatacode)
)
SELECT flight_id,
    coalesce(list(country ORDER BY country) FILTER (country IS NOT NULL), []) AS passed,
    coalesce(list(country ORDER BY country) FILTER (country IS NOT NULL AND stops IS NULL), []) AS overflown
FROM (SELECT DISTINCT flight_id FROM segments WHERE flight_id IS NOT NULL)
LEFT JOIN passed USING (flight_id)
LEFT JOIN stopped USING (flight_id, country)
GROUP BY flight_id
