-- The zips that the roof model estimates, with their split and label.
-- uses: census_by_zip
SELECT zip_code,
       CASE WHEN count_qualified IS NULL THEN 'unlabelled'
            WHEN zip_code[5] IN ('0', '5') THEN 'test' ELSE 'train' END AS split,
       count_qualified AS surveyed_roofs
FROM census_by_zip
LEFT JOIN (SELECT * FROM raw_rooftops QUALIFY count(*) OVER (PARTITION BY region_name) = 1)
    ON region_name = zip_code AND percent_covered >= 80
