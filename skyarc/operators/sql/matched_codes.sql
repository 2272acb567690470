-- Each departures probe with each of the given codes that its pattern matches.
-- The mark added to both sides turns a lone final backslash into a mismatch.
SELECT probe.*, code
FROM airport_probes AS probe, $1
WHERE code || '.' LIKE probe.iatacode || '_' ESCAPE '\'
