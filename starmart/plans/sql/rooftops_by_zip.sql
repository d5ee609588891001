-- uses: zipcode_dim
SELECT region_name AS zip_code, percent_covered, percent_qualified, number_of_panels_total,
       kw_median, count_qualified - existing_installs_count AS potential_installs
FROM raw_rooftops
WHERE region_name IN (SELECT zip_code FROM zipcode_dim)
QUALIFY count(*) OVER (PARTITION BY region_name) = 1 OR percent_covered > 5
