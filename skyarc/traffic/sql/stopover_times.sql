WITH stops AS (
    SELECT takeoff_location AS iatacode, epoch_us(takeoff_time) - epoch_us(lag(landing_time) OVER request) AS micros
    FROM segments
    WINDOW request AS (PARTITION BY seq ORDER BY leg_no, segment_id)
    QUALIFY takeoff_location = lag(landing_location) OVER request AND micros >= 0
)
SELECT iatacode, count(*) AS stopovers, avg(micros) / 1e6 AS mean_s, median(micros) / 1e6 AS median_s,
    max(micros) / 1e6 AS max_s
FROM stops
GROUP BY iatacode
