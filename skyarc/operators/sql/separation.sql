-- For rows with a path from a to b and another from c to d: the metres between the two.
WITH sides AS (
    SELECT *, [
        -array_inner_product(array_cross_product(a, b), c), array_inner_product(array_cross_product(a, b), d),
        -array_inner_product(array_cross_product(c, d), b), array_inner_product(array_cross_product(c, d), a)
    ] AS _sides,
    list_min(_sides) > 1e-15 OR list_max(_sides) < -1e-15 OR a IN (c, d) OR b IN (c, d) AS _meet
    FROM $1
), ends AS (
    SELECT sides AS pair, unnest([a, b, c, d]) AS p, unnest([c, c, a, a]) AS a, unnest([d, d, b, b]) AS b
    FROM sides
    WHERE NOT _meet
), apart AS (
    SELECT pair, min([angle, metres])[2] AS metres FROM @approach(ends) GROUP BY pair
)
SELECT *, 0 AS metres FROM sides WHERE _meet
UNION ALL
SELECT pair.*, metres FROM apart
