-- The latest departures for each given probe and its matching codes, among the segments stored before its "horizon".
SELECT probe.seq, row_number() OVER (PARTITION BY probe.seq ORDER BY takeoff_time DESC, flight_id) AS rank,
    flight_id, takeoff_time
FROM $1 AS probe
JOIN segments ON takeoff_location = code
WHERE horizon IS NULL OR segments.seq < horizon
QUALIFY n IS NULL OR rank <= n
