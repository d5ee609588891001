-- uses: repaired_installs, served_zips
SELECT source, zip_code,
       CASE WHEN zip_code IS NULL OR zip_code = '-9999' THEN 'missing'
            WHEN zipcode IS NOT NULL THEN 'inactive' ELSE 'unknown' END AS reason,
       count(*) AS row_count
FROM (SELECT 'raw_installs' AS source, zip_code FROM repaired_installs
      UNION ALL SELECT 'raw_utility_zips', zip_code FROM served_zips
      UNION ALL SELECT 'raw_census', geo_id FROM raw_census
      UNION ALL SELECT 'raw_rooftops', region_name FROM raw_rooftops)
LEFT JOIN raw_zipcodes ON zip_code = lpad(zipcode, 5, '0')
WHERE decommissioned IS NOT FALSE
GROUP BY ALL
