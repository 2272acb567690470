WITH changes AS (
    SELECT micros, IF(is_takeoff, 1, -1) AS change FROM @movements
    UNION ALL
    SELECT unnest(range(epoch_us(make_timestamp(min(micros))::DATE), max(micros), 86400000000)), 0 FROM @movements
), airborne AS (
    SELECT micros, sum(change) OVER (ORDER BY micros) AS size FROM changes
)
SELECT make_timestamp(micros)::DATE AS day, max(size)::BIGINT AS peak_airborne,
    make_timestamptz(first(micros ORDER BY size DESC, micros)) AS peak_time
FROM airborne
WHERE size > 0
GROUP BY day
