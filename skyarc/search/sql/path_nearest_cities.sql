WITH pairs AS (
    SELECT seq, a, b, p, name, province, country FROM @planned_paths, @points(cities)
), measured AS (
    SELECT seq, name, province, country, round_even(min(metres), 0)::BIGINT AS distance_m
    FROM @approach(pairs)
    GROUP BY seq, name, province, country
)
SELECT seq, row_number() OVER (PARTITION BY seq ORDER BY distance_m, name, province, country) AS rank, * EXCLUDE (seq)
FROM measured
QUALIFY rank <= 5
