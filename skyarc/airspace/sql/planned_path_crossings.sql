WITH routes AS @route_paths(segments), planned AS @planned_paths,
totals AS (
    SELECT seq, count(other_a) AS routes, coalesce(sum(other_segments), 0)::BIGINT AS segments,
        max(other_last_takeoff) AS last_takeoff
    FROM planned
    LEFT JOIN @touches(planned, routes) USING (seq)
    GROUP BY seq
)
SELECT seq, routes, segments, last_takeoff FROM path_probes LEFT JOIN totals USING (seq)
