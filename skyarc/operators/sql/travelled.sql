-- Rows with a path and a share of it, and the point p that far along.
SELECT *, array_value(_u * a[1] + _v * b[1], _u * a[2] + _v * b[2], _u * a[3] + _v * b[3]) AS p
FROM (
    SELECT *,
        IF(arc < 1e-12, 1, sin((1 - share) * arc) / sin(arc)) AS _u,
        IF(arc < 1e-12, 0, sin(share * arc) / sin(arc)) AS _v
    FROM $1
)
