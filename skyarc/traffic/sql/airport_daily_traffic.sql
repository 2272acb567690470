WITH days AS (
    SELECT iatacode, make_timestamp(micros)::DATE AS day,
        count(*) FILTER (is_takeoff) AS departures, count(*) FILTER (NOT is_takeoff) AS arrivals
    FROM @movements
    GROUP BY ALL
)
SELECT *,
    (sum(departures + arrivals) OVER (PARTITION BY iatacode ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT
        AS movements_7d
FROM days
