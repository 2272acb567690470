-- Each segment's takeoff and landing, timed in epoch microseconds.
SELECT unnest([takeoff_location, landing_location]) AS iatacode,
    unnest([epoch_us(takeoff_time), epoch_us(landing_time)]) AS micros,
    unnest([true, false]) AS is_takeoff
FROM segments
