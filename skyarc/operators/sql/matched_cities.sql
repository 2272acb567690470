-- Each city probe with each row of cities that its patterns match, and how many those are.
-- The mark added to both sides turns a lone final backslash into a mismatch.
SELECT probe.seq, probe.n, probe.dist_km, city.*, count(*) OVER (PARTITION BY probe.seq) AS matches
FROM city_probes AS probe, cities AS city
WHERE city.name || '.' LIKE probe.name || '_' ESCAPE '\'
    AND city.province || '.' LIKE probe.province || '_' ESCAPE '\'
    AND city.country || '.' LIKE probe.country || '_' ESCAPE '\'
