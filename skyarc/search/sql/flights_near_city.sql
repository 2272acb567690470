WITH probes AS (SELECT *, NULL::BIGINT AS horizon FROM @matched_cities WHERE matches = 1)
SELECT seq, rank, flight_id, mdist FROM @flybys(probes)
