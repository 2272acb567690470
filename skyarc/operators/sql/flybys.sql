-- The latest flights near the city of each given probe, among the segments stored before its "horizon".
WITH pairs AS (
    SELECT * FROM @points($1), @route_paths(segments)
), passes AS (
    SELECT near.seq, n, dist_km, metres, flight_id, takeoff_time,
        min(metres) OVER (PARTITION BY near.seq, flight_id) AS least_m
    FROM @approach(pairs) AS near
    JOIN @routed(segments) AS leg USING (airport_a, airport_b)
    WHERE metres < dist_km * 1e3 + 1 AND (horizon IS NULL OR leg.seq < horizon)
), dated AS (
    SELECT seq, n, flight_id, least_m, min(takeoff_time) AS takeoff_time
    FROM passes
    WHERE least_m < dist_km * 1e3 AND metres <= least_m + 0.001
    GROUP BY ALL
)
SELECT seq, row_number() OVER (PARTITION BY seq ORDER BY takeoff_time DESC, flight_id) AS rank,
    flight_id, takeoff_time, round_even(least_m / 1000, 0)::BIGINT AS mdist
FROM dated
QUALIFY n IS NULL OR rank <= n
