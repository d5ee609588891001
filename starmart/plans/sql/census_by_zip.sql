-- uses: census_extract, zipcode_dim
SELECT * RENAME (geo_id AS zip_code)
FROM census_extract
WHERE geo_id IN (SELECT zip_code FROM zipcode_dim)
