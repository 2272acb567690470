-- Each path of the first relation with each route of the second that it touches.
WITH plausible AS (
    SELECT own.*, other.a AS c, other.b AS d, other.airport_a AS other_a, other.airport_b AS other_b,
        other.segments AS other_segments, other.last_takeoff AS other_last_takeoff
    FROM $1 AS own, $2 AS other
    WHERE array_inner_product(own.normal, other.a) * array_inner_product(own.normal, other.b) < 1e-6
        AND array_inner_product(other.normal, own.a) * array_inner_product(other.normal, own.b) < 1e-6
        AND array_distance(own.a, other.a) < own.arc + other.arc + 1e-6
)
SELECT * FROM @separation(plausible) WHERE metres <= 0.5
