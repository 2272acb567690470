SELECT leg.segment_id, back.segment_id AS return_segment_id, back.takeoff_time AS return_takeoff,
    (epoch_us(back.takeoff_time) - epoch_us(leg.landing_time)) // 1000000 AS wait_s
FROM segments AS leg
LEFT JOIN segments AS back
    ON back.takeoff_location = leg.landing_location
    AND back.landing_location = leg.takeoff_location
    AND back.takeoff_time > leg.landing_time
QUALIFY row_number() OVER (PARTITION BY leg.segment_id ORDER BY back.takeoff_time, back.segment_id) = 1
