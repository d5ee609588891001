-- uses: metrics_fact, zipcode_dim, utility_dim, installer_dim
SELECT zip_code, potential_installs, battery_system_fraction,
       nullif(city_name, '') AS city_name, nullif(state_name, '') AS state_name,
       nullif(utility_name, '') AS utility_name, nullif(ownership, '') AS ownership,
       nullif(service_type, '') AS service_type, nullif(installer_name, '') AS installer_name
FROM metrics_fact
LEFT JOIN zipcode_dim USING (zip_code)
LEFT JOIN utility_dim USING (zip_code)
LEFT JOIN installer_dim ON installer_id = primary_installer_id
