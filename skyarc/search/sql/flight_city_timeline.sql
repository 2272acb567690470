WITH legs AS (
    SELECT probe.seq, dist_km * 1e3 AS radius, segment_id, micros, takeoff.p AS a, landing.p AS b
    FROM corridor_probes AS probe
    JOIN @routed(segments) USING (flight_id)
    JOIN @points(airports) AS takeoff ON takeoff.iatacode = takeoff_location
    JOIN @points(airports) AS landing ON landing.iatacode = landing_location
), own AS @spanned(legs)
SELECT seq, segment_id, name, province, country, round_even(metres, 0)::BIGINT AS distance_m,
    round_even(share * micros / 1e6, 0)::BIGINT AS after_takeoff_s
FROM @city_passes(own)
