-- uses: metrics_fact, zipcode_dim, utility_dim, installer_dim
SELECT state_name, ownership, count(*) AS fact_rows,
       sum(potential_installs)::BIGINT AS potential_installs,
       avg(average_yearly_electric_bill) AS average_bill,
       count(DISTINCT installer_primary_module_manufacturer)
           FILTER (installer_primary_module_manufacturer <> '-9999') AS manufacturers
FROM metrics_fact
JOIN zipcode_dim USING (zip_code)
JOIN utility_dim USING (zip_code)
LEFT JOIN installer_dim ON installer_id = primary_installer_id
WHERE median_income >= 50000
GROUP BY ALL
