WITH RECURSIVE links AS (
    SELECT DISTINCT takeoff_location AS here, landing_location AS there FROM segments
), reaches (origin, here) AS (
    SELECT iatacode, iatacode FROM airports
    UNION
    SELECT origin, there FROM reaches JOIN links USING (here)
), joins (origin, here) AS (
    SELECT iatacode, iatacode FROM airports
    UNION
    SELECT origin, there FROM joins JOIN (SELECT * FROM links UNION SELECT there, here FROM links) USING (here)
), mutual AS (
    SELECT * FROM reaches INTERSECT SELECT here, origin FROM reaches
)
SELECT *
FROM (SELECT origin AS iatacode, min(here) AS component, count(*) AS component_size FROM joins GROUP BY origin)
JOIN (SELECT origin AS iatacode, min(here) AS strong_component, count(*) AS strong_size FROM mutual GROUP BY origin)
    USING (iatacode)
