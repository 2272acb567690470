WITH stored AS (
    SELECT * EXCLUDE (segment_id), false AS added FROM segments
    UNION ALL BY NAME
    SELECT *, true AS added FROM @accepted_legs ANTI JOIN segments USING (seq)
), totals AS (
    SELECT airport_a, airport_b, count(*) AS segments, min(seq) AS first_seq, count(*) FILTER (added) AS added_segments
    FROM @routed(stored)
    GROUP BY ALL
), paths AS @route_paths(stored),
touched AS (
    SELECT pair.airport_a, pair.airport_b, other.segments = other.added_segments AS other_is_new
    FROM @touches(paths, paths) AS pair
    JOIN totals AS other ON other.airport_a = pair.other_a AND other.airport_b = pair.other_b
    WHERE (pair.airport_a, pair.airport_b) != (pair.other_a, pair.other_b)
)
SELECT totals.*, count(other_is_new) AS touching_routes,
    count(other_is_new) FILTER (other_is_new OR segments = added_segments) AS new_touches
FROM totals
LEFT JOIN touched USING (airport_a, airport_b)
GROUP BY ALL
