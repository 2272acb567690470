SELECT takeoff_location AS iatacode,
    row_number() OVER (PARTITION BY takeoff_location ORDER BY takeoff_time DESC, flight_id, segment_id) AS rank,
    segment_id, flight_id, takeoff_time, landing_location
FROM segments
QUALIFY rank <= 10
