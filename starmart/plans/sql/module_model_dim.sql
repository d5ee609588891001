-- uses: valid_installs
SELECT row_number() OVER (ORDER BY manufacturer_name, module_model) - 1 AS module_model_id, *
FROM (SELECT DISTINCT module_manufacturer_1 AS manufacturer_name, module_model FROM valid_installs)
WHERE manufacturer_name <> '-9999' AND module_model <> '-9999'
