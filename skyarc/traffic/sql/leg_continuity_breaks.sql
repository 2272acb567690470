SELECT segment_id, flight_id, lag(segment_id) OVER flight AS previous_segment_id,
    takeoff_location != lag(landing_location) OVER flight AS airport_jump,
    takeoff_time < lag(landing_time) OVER flight AS time_overlap
FROM segments
WHERE flight_id IS NOT NULL
WINDOW flight AS (PARTITION BY flight_id ORDER BY takeoff_time, segment_id)
QUALIFY airport_jump OR time_overlap
