-- uses: valid_installs
SELECT nullif(COLUMNS(['report_id', 'system_id']), -9999), reported_at, installation_date, zip_code,
       nullif(COLUMNS('^(installer_name|module_manufacturer_.|module_model)$'), '-9999'),
       nullif(COLUMNS('^(module_efficiency|battery_system|feedin_tariff.*)$'), -9999),
       nullif(customer_segment, '-9999') AS customer_segment,
       nullif(COLUMNS(['self_installed', 'system_size_kw', 'installed_price']), -9999)
FROM valid_installs
