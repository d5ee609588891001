-- uses: zipcode_dim, census_by_zip, zip_distances
WITH known AS (SELECT zip_code, median_income FROM census_by_zip WHERE median_income IS NOT NULL)
SELECT zip_code, median_income, donor_zip, distance_km
FROM zipcode_dim
LEFT JOIN (SELECT *, zip_code AS donor_zip, 0::DOUBLE AS distance_km FROM known
           UNION ALL
           SELECT d.zip_code, median_income, other_zip, round(km * 1000) / 1000 AS distance_km
           FROM zip_distances AS d JOIN known ON known.zip_code = other_zip
           WHERE km <= 50 AND d.zip_code NOT IN (SELECT zip_code FROM known)
           QUALIFY row_number() OVER (PARTITION BY d.zip_code ORDER BY distance_km, other_zip) = 1)
    USING (zip_code)
