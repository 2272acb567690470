-- For rows with a point p and a path from a to b: the angle and metres to the path's closest point q,
-- and the share of the path that lies before q.
WITH normals AS (
    SELECT *, array_cross_product(a, b) AS _n, sqrt(array_inner_product(_n, _n)) AS _size FROM $1
), feet AS (
    SELECT *,
        array_inner_product(p, _n) / greatest(_size * _size, 1e-300) AS _lift,
        array_value(p[1] - _lift * _n[1], p[2] - _lift * _n[2], p[3] - _lift * _n[3]) AS _f,
        sqrt(array_inner_product(_f, _f)) AS _level
    FROM normals
), closest AS (
    SELECT *,
        CASE
            WHEN _size >= 1e-12 AND _level >= 1e-12
                AND array_inner_product(array_cross_product(a, p), _n) > 0
                AND array_inner_product(array_cross_product(p, b), _n) > 0
                THEN array_value(_f[1] / _level, _f[2] / _level, _f[3] / _level)
            WHEN array_distance(p, b) < array_distance(p, a) - 1e-14 THEN b
            ELSE a
        END AS q
    FROM feet
), angles AS (
    SELECT *,
        array_cross_product(p, q) AS _pq,
        array_cross_product(a, q) AS _aq,
        atan2(sqrt(array_inner_product(_pq, _pq)), array_inner_product(p, q)) AS angle
    FROM closest
)
SELECT * EXCLUDE (_n, _size, _lift, _f, _level, _pq, _aq),
    IF(_size < 1e-12, 0, atan2(sqrt(array_inner_product(_aq, _aq)), array_inner_product(a, q))
        / atan2(_size, array_inner_product(a, b))) AS share,
    IF(angle < 1e-12, 0, 6378137 * (angle - (
        (angle + 3 * sin(angle)) / (2 * pow(sin(angle / 2), 2)) * pow(p[3] - q[3], 2)
        + (angle - 3 * sin(angle)) / greatest(2 * pow(cos(angle / 2), 2), 1e-12) * pow(p[3] + q[3], 2)
    ) / (4 * 298.257223563))) AS metres
FROM angles
