WITH codes AS (SELECT iatacode AS code FROM airports)
SELECT seq, count(code) AS matches, coalesce(list(code ORDER BY code) FILTER (code IS NOT NULL), []) AS codes
FROM airport_probes
LEFT JOIN @matched_codes(codes) USING (seq)
GROUP BY seq
