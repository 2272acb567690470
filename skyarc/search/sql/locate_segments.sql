SELECT segment_id, flight_id, takeoff.latitude AS takeoff_latitude, takeoff.longitude AS takeoff_longitude,
    landing.latitude AS landing_latitude, landing.longitude AS landing_longitude,
    round_even(length_m, 0)::BIGINT AS length_m
FROM @routed(segments)
LEFT JOIN @route_paths(segments) USING (airport_a, airport_b)
JOIN airports AS takeoff ON takeoff.iatacode = takeoff_location
JOIN airports AS landing ON landing.iatacode = landing_location
