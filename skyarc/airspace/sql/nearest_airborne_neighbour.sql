WITH noons AS (
    SELECT *, unnest(range(epoch_us(make_timestamp(epoch_us(takeoff_time))::DATE) + 43200000000,
        epoch_us(landing_time), 86400000000)) AS tick
    FROM @routed(segments)
), sky AS (
    SELECT make_timestamp(tick)::DATE AS day, segment_id, flight_id, p FROM @airborne(noons)
), pairs AS (
    SELECT day, own.segment_id, own.p, other.segment_id AS nearest_segment_id, other.p AS a, other.p AS b
    FROM sky AS own
    JOIN sky AS other USING (day)
    WHERE own.segment_id != other.segment_id AND (own.flight_id = other.flight_id) IS NOT TRUE
)
SELECT day, segment_id, nearest_segment_id, round_even(metres, 0)::BIGINT AS distance_m
FROM sky
LEFT JOIN @approach(pairs) USING (day, segment_id)
QUALIFY row_number() OVER (PARTITION BY day, segment_id ORDER BY distance_m, nearest_segment_id) = 1
