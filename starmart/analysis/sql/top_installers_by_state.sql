-- uses: valid_installs
SELECT state_name, install_year,
       (row_number() OVER (market ORDER BY install_rows DESC, installer_name))::INT AS rank,
       installer_name, install_rows, install_rows / sum(install_rows) OVER market AS market_share
FROM (SELECT state_name, year(installation_date)::INT AS install_year, installer_name,
             count(*) AS install_rows
      FROM valid_installs
      WHERE customer_segment = 'RES' AND installation_date IS NOT NULL AND installer_name <> '-9999'
      GROUP BY ALL)
WINDOW market AS (PARTITION BY state_name, install_year)
QUALIFY rank <= 5
