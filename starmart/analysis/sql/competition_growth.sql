-- uses: valid_installs
WITH active AS (
    SELECT *, list(install_year) OVER (PARTITION BY city_name, state_name, installer_name) AS seen
    FROM (SELECT city_name, state_name, installer_name,
                 year(installation_date)::INT AS install_year, count(*) AS n
          FROM valid_installs
          WHERE installer_name <> '-9999' AND installation_date IS NOT NULL
          GROUP BY ALL)
), yearly AS (
    SELECT city_name, state_name, install_year, sum(n)::BIGINT AS install_rows,
           count(*) AS active_installers,
           count(*) FILTER (install_year = list_min(seen)) AS new_installers,
           count(*) FILTER (list_contains(seen, install_year - 1)) AS retained_installers
    FROM active GROUP BY ALL
)
SELECT y.*, coalesce(p.active_installers, 0) AS previous_active
FROM yearly AS y
LEFT JOIN yearly AS p ON p.city_name IS NOT DISTINCT FROM y.city_name
    AND p.state_name IS NOT DISTINCT FROM y.state_name AND p.install_year = y.install_year - 1
