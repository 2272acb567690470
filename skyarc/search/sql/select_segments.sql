SELECT probe.seq, row_number() OVER (PARTITION BY probe.seq ORDER BY takeoff_time, segment_id) AS rank,
    segment_id, takeoff_location, takeoff_time, landing_location, landing_time
FROM corridor_probes AS probe
JOIN segments USING (flight_id)
