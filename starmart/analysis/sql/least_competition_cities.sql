-- uses: top_cities_by_installs, valid_installs
SELECT (row_number() OVER (
            ORDER BY saturation, potential_installs DESC, city_name, state_name))::INT
           AS competition_rank,
       *
FROM (SELECT city_name, state_name, potential_installs, count(zip_code) AS install_rows,
             count(DISTINCT nullif(installer_name, '-9999')) AS installers,
             install_rows / potential_installs AS saturation
      FROM top_cities_by_installs LEFT JOIN valid_installs USING (city_name, state_name)
      WHERE city_name IS NOT NULL AND state_name IS NOT NULL AND potential_installs > 0
      GROUP BY city_name, state_name, potential_installs)
