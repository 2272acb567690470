WITH due AS (
    SELECT seq, EXISTS (
        SELECT 1 FROM segments AS stored
        WHERE stored.seq = leg.seq AND stored.leg_no = leg.leg_no
            AND stored.flight_id IS NOT DISTINCT FROM leg.flight_id
            AND stored.takeoff_location = leg.takeoff_location AND stored.takeoff_time = leg.takeoff_time
            AND stored.landing_location = leg.landing_location AND stored.landing_time = leg.landing_time) AS found
    FROM @accepted_legs AS leg
), counted AS (
    SELECT seq, flight_id,
        stops IS NULL OR seq IN (SELECT seq FROM @checked_legs WHERE reason IS NOT NULL) AS invalid,
        (SELECT count(*) FROM due WHERE due.seq = request.seq AND found) AS matched_legs,
        (SELECT count(*) FROM due WHERE due.seq = request.seq AND NOT found) AS missing_legs,
        (SELECT count(*) FROM segments WHERE segments.seq = request.seq) AS stored_segments
    FROM (SELECT DISTINCT * FROM itineraries) AS request
)
SELECT seq, flight_id,
    CASE
        WHEN stored_segments > matched_legs THEN 'conflict'
        WHEN matched_legs > 0 AND missing_legs > 0 THEN 'partial'
        WHEN matched_legs > 0 THEN 'stored'
        WHEN missing_legs > 0 THEN 'pending'
        WHEN invalid THEN 'rejected'
        ELSE 'empty'
    END AS status,
    matched_legs, missing_legs, stored_segments - matched_legs AS surplus_segments
FROM counted
