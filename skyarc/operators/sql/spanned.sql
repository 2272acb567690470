-- The rows whose ends a and b are joined by a path, with its normal and its arc in radians.
SELECT *
FROM (
    SELECT *,
        array_cross_product(a, b) AS normal,
        atan2(sqrt(array_inner_product(normal, normal)), array_inner_product(a, b)) AS arc
    FROM $1
)
WHERE arc < pi() - 1e-9
