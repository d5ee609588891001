-- Haversine distances of all pairs of valid zips within half a degree of latitude, about 55 km.
-- uses: zipcode_dim
SELECT a.zip_code, b.zip_code AS other_zip,
       2 * 6371 * asin(least(1, sqrt(
           pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS km
FROM (SELECT *, floor(latitude * 2) + unnest([-1, 0, 1]) AS band FROM zipcode_dim) AS a
JOIN zipcode_dim AS b ON a.band = floor(b.latitude * 2) AND abs(a.latitude - b.latitude) <= 0.5
WHERE a.longitude IS NOT NULL AND b.longitude IS NOT NULL
    AND (abs(a.latitude) > 55 OR abs(a.longitude - b.longitude) NOT BETWEEN 1 AND 359)
