-- Row count, means and most frequent installer per zip.
-- uses: valid_installs
SELECT zip_code, count(*) AS install_rows,
       avg(if(battery_system = -9999, 0, battery_system)) AS battery_system_fraction,
       avg(if(feedin_tariff = -9999, 0, feedin_tariff)) AS mean_annual_feedin_tariff,
       first(installer_name ORDER BY n DESC, installer_name) FILTER (installer_name IS NOT NULL)
           AS primary_installer_name
FROM (SELECT *, count(*) OVER (PARTITION BY zip_code, installer_name) AS n FROM valid_installs)
GROUP BY zip_code
