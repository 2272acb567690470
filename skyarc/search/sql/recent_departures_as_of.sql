WITH codes AS (SELECT DISTINCT takeoff_location AS code FROM segments),
probes AS (SELECT *, seq AS horizon FROM @matched_codes(codes))
SELECT * FROM @departures(probes)
