WITH RECURSIVE ties AS (
    SELECT DISTINCT own.flight_id AS here, other.flight_id AS there
    FROM segments AS own
    JOIN segments AS other USING (takeoff_location, takeoff_time, landing_location, landing_time)
    WHERE own.flight_id IS NOT NULL AND other.flight_id IS NOT NULL
), reaches (flight_id, here) AS (
    SELECT here, there FROM ties
    UNION
    SELECT flight_id, there FROM reaches JOIN ties USING (here)
)
SELECT flight_id, min(here) AS canonical_id, count(*) AS group_size FROM reaches GROUP BY flight_id
