-- uses: utility_rates
SELECT coalesce(region_name, geo_id, i.zip_code, u.zip_code) AS full_zip,
       count_qualified - existing_installs_count AS potential_installs, median_income,
       battery_system_fraction, average_yearly_bill
FROM raw_rooftops
FULL JOIN raw_census ON geo_id = region_name
FULL JOIN (SELECT zip_code,
                  avg(if(battery_system = -9999, 0, battery_system)) AS battery_system_fraction
           FROM raw_installs WHERE zip_code <> '-9999' GROUP BY ALL) AS i
    ON i.zip_code = region_name
FULL JOIN utility_rates AS u ON u.zip_code = region_name
