-- uses: rooftops_by_zip, census_by_zip, zipcode_dim
SELECT city_name, state_name, count(*) AS zips, count(*) FILTER (has_roofs) AS surveyed_zips,
       coalesce(sum(homes), 0) AS family_homes,
       coalesce(sum(homes) FILTER (has_roofs), 0) AS surveyed_family_homes,
       surveyed_family_homes / nullif(family_homes, 0) AS surveyed_share
FROM (SELECT city_name, state_name, family_homes AS homes,
             zip_code IN (SELECT zip_code FROM rooftops_by_zip WHERE potential_installs IS NOT NULL)
                 AS has_roofs
      FROM zipcode_dim LEFT JOIN census_by_zip USING (zip_code))
GROUP BY city_name, state_name
