-- The routes of the given segments that have a path, with their traffic and length.
WITH flown AS (
    SELECT airport_a, airport_b, count(*) AS segments, max(takeoff_time) AS last_takeoff
    FROM @routed($1)
    GROUP BY ALL
), placed AS (
    SELECT flown.*, first.p AS a, second.p AS b
    FROM flown
    JOIN @points(airports) AS first ON first.iatacode = airport_a
    JOIN @points(airports) AS second ON second.iatacode = airport_b
), end_to_end AS (
    SELECT airport_a, airport_b, a AS p, b AS a, b FROM placed
)
SELECT path.*, measured.metres AS length_m
FROM @spanned(placed) AS path
JOIN @approach(end_to_end) AS measured USING (airport_a, airport_b)
