SELECT 'segments' AS table_name, count(*) AS rows_before, 0::BIGINT AS rows_after,
    ['segment_id', 'flight_id', 'takeoff_location', 'takeoff_time', 'landing_location', 'landing_time', 'seq', 'leg_no']
        AS column_names
FROM segments
UNION ALL
SELECT 'airports', count(*), count(*), ['iatacode', 'name', 'country', 'latitude', 'longitude'] FROM airports
UNION ALL
SELECT 'cities', count(*), count(*), ['name', 'province', 'country', 'latitude', 'longitude'] FROM cities
