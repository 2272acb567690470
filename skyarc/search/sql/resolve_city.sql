WITH matched AS @matched_cities
SELECT seq, coalesce(counted.matches, 0) AS matches,
    CASE
        WHEN counted.matches IS NULL THEN 'unknown'
        WHEN counted.matches > 1 THEN 'ambiguous'
        WHEN isfinite(latitude) AND isfinite(longitude) THEN 'found'
        ELSE 'no_position'
    END AS status,
    city.name, city.province, city.country, latitude, longitude
FROM city_probes
LEFT JOIN (SELECT DISTINCT seq, matches FROM matched) AS counted USING (seq)
LEFT JOIN (SELECT * FROM matched WHERE matches = 1) AS city USING (seq)
