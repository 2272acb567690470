SELECT segment_id, takeoff_location, landing_location, micros / 1e6 AS duration_s, usual / 1e6 AS median_s,
    IF(micros < usual, 'too_short', 'too_long') AS verdict
FROM (SELECT *, median(micros) OVER (PARTITION BY takeoff_location, landing_location) AS usual FROM @routed(segments))
WHERE 3 * micros < usual OR micros > 3 * usual
