WITH monthly AS (
    SELECT airport_a, airport_b, date_trunc('month', make_timestamp(epoch_us(takeoff_time)))::DATE AS month,
        count(*) AS segments
    FROM @routed(segments)
    GROUP BY ALL
), before AS (
    SELECT airport_a, airport_b, (month + INTERVAL 1 MONTH)::DATE AS month, segments FROM monthly
)
SELECT airport_a, airport_b, month,
    coalesce(monthly.segments, 0) AS segments, coalesce(before.segments, 0) AS previous_segments,
    CASE WHEN before.segments IS NULL THEN 'opened' WHEN monthly.segments IS NULL THEN 'closed' ELSE 'continued' END
        AS status
FROM monthly
FULL JOIN before USING (airport_a, airport_b, month)
WHERE month > (SELECT min(month) FROM monthly) AND month <= (SELECT max(month) FROM monthly)
