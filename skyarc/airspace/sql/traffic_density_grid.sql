WITH quarters AS (
    SELECT *,
        unnest(range((epoch_us(takeoff_time) // 900000000 - 1) * 900000000, epoch_us(landing_time), 900000000)) AS tick
    FROM @routed(segments)
), degrees AS (
    SELECT segment_id,
        floor(round(degrees(atan2(p[3], sqrt(p[1] * p[1] + p[2] * p[2]))), 6))::INTEGER AS latitude,
        floor(round(degrees(atan2(p[2], p[1])), 6))::INTEGER AS longitude
    FROM @airborne(quarters)
)
SELECT least(latitude, 89) AS cell_latitude, IF(longitude = 180, -180, longitude) AS cell_longitude,
    count(*) AS positions, count(DISTINCT segment_id) AS segments
FROM degrees
GROUP BY ALL
