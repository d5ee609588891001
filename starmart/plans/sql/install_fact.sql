-- uses: current_reports, zipcode_dim, installer_dim, manufacturer_dim, module_model_dim
SELECT system_id, zip_code, nullif(feedin_tariff, -9999) AS feedin_tariff,
       nullif(feedin_tariff_years, -9999) AS feedin_tariff_years,
       nullif(module_efficiency, -9999) AS module_efficiency, installer_id, manufacturer_id,
       module_model_id
FROM (SELECT *, module_manufacturer_1 AS manufacturer_name FROM current_reports)
JOIN zipcode_dim USING (zip_code)
LEFT JOIN installer_dim USING (installer_name)
LEFT JOIN manufacturer_dim USING (manufacturer_name)
LEFT JOIN module_model_dim USING (manufacturer_name, module_model)
