WITH ends AS (
    SELECT seq, unnest([takeoff_location, landing_location]) AS code, unnest([true, false]) AS is_takeoff
    FROM @checked_legs
)
SELECT code, count(*) FILTER (is_takeoff) AS takeoffs, count(*) FILTER (NOT is_takeoff) AS landings,
    count(DISTINCT seq) AS requests, min(seq) AS first_seq
FROM ends
WHERE code IS NOT NULL AND code NOT IN (SELECT iatacode FROM airports)
GROUP BY code
