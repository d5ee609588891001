-- uses: top_city_scorecard, metrics_fact, zipcode_dim, installer_dim
SELECT city_name, state_name, city_label, first(maker ORDER BY n DESC, maker) AS module_manufacturer
FROM (SELECT city_name, state_name, city_label, installer_primary_module_manufacturer AS maker,
             count(*) AS n
      FROM top_city_scorecard
      JOIN zipcode_dim USING (city_name, state_name)
      JOIN metrics_fact USING (zip_code)
      JOIN installer_dim ON installer_id = primary_installer_id
      WHERE maker <> '-9999'
      GROUP BY ALL)
GROUP BY ALL
