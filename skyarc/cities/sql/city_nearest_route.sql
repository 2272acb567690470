WITH pairs AS (SELECT * FROM @points(cities), @route_paths(segments)),
options AS (
    SELECT name, province, country, airport_a, airport_b, round_even(metres, 0)::BIGINT AS distance_m, segments
    FROM @approach(pairs)
    UNION ALL BY NAME
    SELECT name, province, country FROM cities
)
SELECT * FROM options
QUALIFY row_number() OVER (PARTITION BY name, province, country ORDER BY distance_m, airport_a, airport_b) = 1
