WITH routes AS @route_paths(segments),
meetings AS (
    SELECT airport_a, airport_b, other_a, other_b, a, b, c, d,
        array_cross_product(normal, array_cross_product(c, d)) AS line,
        sqrt(array_inner_product(line, line))
            * sign(array_inner_product(line, a) + array_inner_product(line, b)) AS size,
        array_value(line[1] / size, line[2] / size, line[3] / size) AS p
    FROM @touches(routes, routes)
    WHERE airport_a < other_a AND airport_b NOT IN (other_a, other_b) AND metres = 0 AND abs(size) > 1e-15
), measures AS (
    SELECT airport_a, airport_b, other_a, other_b, p, unnest(range(6)) AS measure,
        unnest([a, c, a, b, c, d]) AS a, unnest([b, d, meetings.a, b, c, d]) AS b
    FROM meetings
), crossings AS (
    SELECT airport_a, airport_b, other_a, other_b,
        min(share) FILTER (measure = 0) AS share, min(share) FILTER (measure = 1) AS other_share
    FROM @approach(measures)
    GROUP BY ALL
    HAVING min(metres) FILTER (measure > 1) > 50e3
), runs AS (
    SELECT airport_a, airport_b,
        epoch_us(IF(takeoff_location = airport_a, takeoff_time, landing_time)) AS at_a,
        IF(takeoff_location = airport_a, micros, -micros) AS micros
    FROM @routed(segments)
), gaps AS (
    SELECT crossings.*,
        abs(first.at_a - second.at_a + share * first.micros - other_share * second.micros) / 1e6 AS gap_s
    FROM crossings
    JOIN runs AS first USING (airport_a, airport_b)
    JOIN runs AS second ON second.airport_a = other_a AND second.airport_b = other_b
)
SELECT airport_a, airport_b, other_a, other_b, count(*) AS conflicts, round_even(min(gap_s), 0)::BIGINT AS least_gap_s
FROM gaps
WHERE round(gap_s, 6) < 900
GROUP BY airport_a, airport_b, other_a, other_b
