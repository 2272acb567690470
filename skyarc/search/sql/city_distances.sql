WITH planned AS (SELECT *, dist_km * 1e3 AS radius FROM @planned_paths)
SELECT seq, name, province, country, round_even(metres, 0)::BIGINT AS distance_m FROM @city_passes(planned)
