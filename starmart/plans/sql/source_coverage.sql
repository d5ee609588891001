-- uses: stage_zips, zipcode_dim
SELECT state_name, count(*) AS valid_zips,
       count(*) FILTER ('utility' IN found) AS utility_zips,
       count(*) FILTER ('installs' IN found) AS install_zips,
       count(*) FILTER ('census' IN found) AS census_zips,
       count(*) FILTER ('rooftops' IN found) AS rooftop_zips,
       count(found) AS any_source_zips, count(*) FILTER (len(found) = 4) AS all_source_zips
FROM zipcode_dim
LEFT JOIN (SELECT zip_code, list(DISTINCT dataset) AS found FROM stage_zips GROUP BY ALL)
    USING (zip_code)
GROUP BY state_name
