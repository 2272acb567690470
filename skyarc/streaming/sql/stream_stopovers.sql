SELECT landing.segment_id, takeoff.segment_id AS next_segment_id, landing.landing_location AS iatacode,
    landing.landing_time, takeoff.takeoff_time AS next_takeoff
FROM segments AS landing
LEFT JOIN segments AS takeoff
    ON takeoff.seq = landing.seq
    AND takeoff.leg_no = landing.leg_no + 1
    AND takeoff.takeoff_location = landing.landing_location
    AND epoch_us(takeoff.takeoff_time) >= epoch_us(landing.landing_time)
    AND epoch_us(takeoff.takeoff_time) <= epoch_us(landing.landing_time) + 21600000000
