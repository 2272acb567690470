SELECT *, count(reason) OVER (PARTITION BY seq) = 0 AS accepted FROM @checked_legs
