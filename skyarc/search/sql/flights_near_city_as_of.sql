WITH probes AS (SELECT *, seq AS horizon FROM @matched_cities WHERE matches = 1)
SELECT * FROM @flybys(probes)
