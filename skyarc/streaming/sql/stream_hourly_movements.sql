SELECT iatacode, make_timestamptz(epoch_us(date_trunc('hour', make_timestamp(micros)))) AS hour_start,
    count(*) FILTER (is_takeoff) AS departures, count(*) FILTER (NOT is_takeoff) AS arrivals
FROM @movements
GROUP BY ALL
