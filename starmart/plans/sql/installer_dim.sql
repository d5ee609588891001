-- uses: valid_installs
SELECT row_number() OVER (ORDER BY installer_name) - 1 AS installer_id, installer_name,
       first(maker ORDER BY n DESC, maker) FILTER (maker IS NOT NULL)
           AS installer_primary_module_manufacturer
FROM (SELECT installer_name, module_manufacturer_1 AS maker, count(*) AS n
      FROM valid_installs WHERE installer_name IS NOT NULL GROUP BY ALL)
GROUP BY installer_name
