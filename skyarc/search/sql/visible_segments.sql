SELECT probe.seq,
    count(*) FILTER (segments.seq < probe.seq) AS visible,
    count(*) FILTER (segments.seq >= probe.seq) AS stored_later
FROM corridor_probes AS probe
LEFT JOIN segments USING (flight_id)
GROUP BY probe.seq
