-- The given segments that have a path and have taken off by their "tick", with their point p at that time.
WITH underway AS (
    SELECT *, (tick - epoch_us(takeoff_time)) / micros AS flown,
        IF(takeoff_location = airport_a, flown, 1 - flown) AS share
    FROM $1
    JOIN @route_paths(segments) USING (airport_a, airport_b)
    WHERE tick >= epoch_us(takeoff_time)
)
SELECT * FROM @travelled(underway)
