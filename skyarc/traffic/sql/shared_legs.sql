SELECT takeoff_location, takeoff_time, landing_location, landing_time,
    list_sort(list_distinct(list(flight_id))) AS flight_ids, count(*) AS segments
FROM segments
GROUP BY takeoff_location, takeoff_time, landing_location, landing_time
HAVING count(DISTINCT flight_id) > 1
