-- The legs of the itineraries, with what is wrong with each.
WITH legs AS (
    SELECT seq, (i - 1)::INTEGER AS leg_no, flight_id,
        stops[i].airport AS takeoff_location, stops[i].takeoff_time AS takeoff_time,
        stops[i + 1].airport AS landing_location, stops[i + 1].landing_time AS landing_time
    FROM (SELECT *, unnest(range(1, len(stops))) AS i FROM (SELECT DISTINCT * FROM itineraries))
)
SELECT *,
    CASE
        WHEN takeoff_location IS NULL OR takeoff_time IS NULL OR landing_location IS NULL OR landing_time IS NULL
            THEN 'missing_field'
        WHEN takeoff_location NOT IN (SELECT iatacode FROM airports) THEN 'unknown_airport'
        WHEN landing_location NOT IN (SELECT iatacode FROM airports) THEN 'unknown_airport'
        WHEN takeoff_time >= landing_time THEN 'time_order'
    END AS reason
FROM legs
