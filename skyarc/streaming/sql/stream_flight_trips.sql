WITH paused AS (
    SELECT *, epoch_us(takeoff_time) - epoch_us(max(landing_time) OVER (
        PARTITION BY flight_id ORDER BY takeoff_time, segment_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) AS pause
    FROM segments
    WHERE flight_id IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (pause > 6 * 3600e6) OVER (PARTITION BY flight_id ORDER BY takeoff_time, segment_id) AS trip
    FROM paused
)
SELECT flight_id, min(takeoff_time) AS trip_start, max(landing_time) AS trip_end, count(*) AS legs
FROM numbered
GROUP BY flight_id, trip
