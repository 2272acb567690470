SELECT flight_id, seq,
    list_prepend(first(takeoff_location ORDER BY leg_no), list(landing_location ORDER BY leg_no)) AS airports,
    first(takeoff_time ORDER BY leg_no) AS takeoff_time, last(landing_time ORDER BY leg_no) AS landing_time
FROM @accepted_legs
WHERE flight_id IS NOT NULL
GROUP BY flight_id, seq
QUALIFY seq = max(seq) OVER (PARTITION BY flight_id)
