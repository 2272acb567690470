-- The planned paths that exist.
WITH takeoffs AS (
    SELECT seq, dist_km, takeoff_latitude AS latitude, takeoff_longitude AS longitude FROM path_probes
), landings AS (
    SELECT seq, landing_latitude AS latitude, landing_longitude AS longitude FROM path_probes
), placed AS (
    SELECT seq, dist_km, first.p AS a, second.p AS b
    FROM @points(takeoffs) AS first
    JOIN @points(landings) AS second USING (seq)
)
SELECT * FROM @spanned(placed)
