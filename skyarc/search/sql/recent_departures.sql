WITH codes AS (SELECT DISTINCT takeoff_location AS code FROM segments),
probes AS (SELECT *, NULL::BIGINT AS horizon FROM @matched_codes(codes))
SELECT seq, rank, flight_id FROM @departures(probes)
