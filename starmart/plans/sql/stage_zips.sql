-- The zip of every row of the four per-zip stages.
-- uses: utility_by_zip, installs_by_zip, census_by_zip, rooftops_by_zip
SELECT 'utility' AS dataset, zip_code FROM utility_by_zip
UNION ALL SELECT 'installs', zip_code FROM installs_by_zip
UNION ALL SELECT 'census', zip_code FROM census_by_zip
UNION ALL SELECT 'rooftops', zip_code FROM rooftops_by_zip
