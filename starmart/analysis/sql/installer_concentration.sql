-- uses: valid_installs
SELECT city_name, state_name, sum(n)::BIGINT AS install_rows, count(*) AS installers,
       first(installer_name ORDER BY n DESC, installer_name) AS top_installer,
       max(part) AS top_share, sum(part * part) AS concentration
FROM (SELECT city_name, state_name, installer_name, count(*) AS n,
             count(*) / sum(count(*)) OVER (PARTITION BY city_name, state_name) AS part
      FROM valid_installs WHERE installer_name <> '-9999'
      GROUP BY city_name, state_name, installer_name)
GROUP BY ALL
