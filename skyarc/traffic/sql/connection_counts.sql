SELECT arrival.segment_id, arrival.landing_location AS iatacode, count(onward.segment_id) AS connections
FROM segments AS arrival
LEFT JOIN segments AS onward
    ON onward.takeoff_location = arrival.landing_location
    AND onward.landing_location != arrival.takeoff_location
    AND epoch_us(onward.takeoff_time) >= epoch_us(arrival.landing_time) + 2700000000
    AND epoch_us(onward.takeoff_time) <= epoch_us(arrival.landing_time) + 14400000000
GROUP BY ALL
