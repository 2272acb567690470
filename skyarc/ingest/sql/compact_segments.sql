SELECT *, count(*) OVER alike AS copies
FROM segments
WINDOW alike AS (PARTITION BY flight_id, takeoff_location, takeoff_time, landing_location, landing_time)
QUALIFY row_number() OVER (alike ORDER BY seq, segment_id) = 1
