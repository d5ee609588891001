-- The zips that are divided into segments, with their three features.
-- uses: census_by_zip
SELECT zip_code, median_income, median_age,
       owner_occupied_housing_units / occupied_housing_units AS owner_share
FROM census_by_zip
WHERE occupied_housing_units >= 100 AND median_income + median_age + owner_share IS NOT NULL
