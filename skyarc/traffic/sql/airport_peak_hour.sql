WITH hours AS (
    SELECT *,
        count(*) OVER (PARTITION BY iatacode ORDER BY micros RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS size
    FROM @movements
)
SELECT iatacode, make_timestamptz(first(micros ORDER BY size DESC, micros)) AS peak_start,
    max(size) AS peak_movements, count(*) AS movements
FROM hours
GROUP BY iatacode
