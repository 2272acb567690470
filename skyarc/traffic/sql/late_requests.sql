WITH requests AS (
    SELECT seq, count(*) AS segments, min(takeoff_time) AS first_takeoff,
        max(first_takeoff) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM segments
    GROUP BY seq
)
SELECT *, (epoch_us(newest_before) - epoch_us(first_takeoff)) // 1000000 AS late_s
FROM requests
WHERE epoch_us(newest_before) - epoch_us(first_takeoff) > 3600e6
