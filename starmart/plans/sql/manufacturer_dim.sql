-- uses: valid_installs
SELECT row_number() OVER (ORDER BY manufacturer_name) - 1 AS manufacturer_id, manufacturer_name,
       count(*) AS install_rows,
       count(*) FILTER (manufacturer_name = module_manufacturer_1) AS first_listed_rows
FROM (SELECT module_manufacturer_1,
             unnest(list_distinct(
                 [module_manufacturer_1, module_manufacturer_2, module_manufacturer_3]))
                 AS manufacturer_name
      FROM valid_installs)
WHERE manufacturer_name <> '-9999'
GROUP BY manufacturer_name
