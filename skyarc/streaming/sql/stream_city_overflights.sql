WITH routes AS (SELECT *, 25e3 AS radius FROM @route_paths(segments))
SELECT name, province, country, date_trunc('month', make_timestamp(epoch_us(takeoff_time)))::DATE AS month,
    count(*) AS passes, round_even(min(metres), 0)::BIGINT AS closest_m, max(takeoff_time) AS last_takeoff
FROM @city_passes(routes)
JOIN @routed(segments) USING (airport_a, airport_b)
GROUP BY name, province, country, month
