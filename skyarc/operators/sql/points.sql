-- Rows with a position, and its unit vector p.
SELECT *, array_value(cos(phi) * cos(lam), cos(phi) * sin(lam), sin(phi)) AS p
FROM (
    SELECT *, radians(latitude) AS phi, radians(longitude) AS lam
    FROM $1
    WHERE isfinite(latitude) AND isfinite(longitude)
)
