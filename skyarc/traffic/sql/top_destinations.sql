SELECT takeoff_location, row_number() OVER (airport ORDER BY segments DESC, landing_location) AS rank,
    landing_location, segments, segments / sum(segments) OVER airport AS share
FROM (SELECT takeoff_location, landing_location, count(*) AS segments FROM segments GROUP BY ALL)
WINDOW airport AS (PARTITION BY takeoff_location)
QUALIFY rank <= 5
