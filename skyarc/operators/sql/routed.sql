-- The segments with their routes and flying times.
SELECT *,
    least(takeoff_location, landing_location) AS airport_a,
    greatest(takeoff_location, landing_location) AS airport_b,
    epoch_us(landing_time) - epoch_us(takeoff_time) AS micros
FROM $1
