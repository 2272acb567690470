-- The legs of the itineraries that have no faulty leg.
SELECT * EXCLUDE (reason) FROM @checked_legs QUALIFY count(reason) OVER (PARTITION BY seq) = 0
