WITH checks AS (
    SELECT 'segments' AS table_name,
        unnest(['null_flight_id', 'unknown_airport', 'time_order', 'no_path']) AS rule,
        unnest([
            flight_id IS NULL,
            airport_a NOT IN (SELECT iatacode FROM airports) OR airport_b NOT IN (SELECT iatacode FROM airports),
            micros <= 0,
            arc IS NULL
        ]) AS is_bad
    FROM @routed(segments)
    LEFT JOIN @route_paths(segments) USING (airport_a, airport_b)
    UNION ALL
    SELECT 'airports', unnest(['no_position', 'unused']), unnest([
        (isfinite(latitude) AND isfinite(longitude)) IS NOT TRUE,
        iatacode NOT IN (SELECT unnest([takeoff_location, landing_location]) FROM segments)
    ])
    FROM airports
    UNION ALL
    SELECT 'cities', unnest(['no_position', 'null_key', 'repeated_key']), unnest([
        (isfinite(latitude) AND isfinite(longitude)) IS NOT TRUE,
        name IS NULL OR province IS NULL OR country IS NULL,
        alike > 1
    ])
    FROM (SELECT *, count(*) OVER (PARTITION BY name, province, country) AS alike FROM cities)
)
SELECT table_name, rule, count(*) AS total_rows, count(*) FILTER (is_bad) AS bad_rows FROM checks GROUP BY ALL
