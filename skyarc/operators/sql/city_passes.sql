-- Each given path with each city under its radius, measured at the city's nearest row.
WITH plausible AS (
    SELECT path, path.a, path.b, city.p, city.name, city.province, city.country
    FROM $1 AS path, @points(cities) AS city
    WHERE abs(array_inner_product(city.p, path.normal)) <= path.radius / 6e6 * sin(path.arc) + 1e-12
        AND array_distance(city.p, path.a) <= path.arc + path.radius / 6e6
), nearest_rows AS (
    SELECT path, name, province, country, min(metres) AS metres, min([metres, share])[2] AS share
    FROM @approach(plausible)
    WHERE metres < path.radius
    GROUP BY ALL
)
SELECT path.*, * EXCLUDE (path) FROM nearest_rows
