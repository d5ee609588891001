-- uses: valid_installs, installer_dim
SELECT row_number() OVER (ORDER BY is_new, installer_name) - 1 AS installer_id, installer_name,
       installer_primary_module_manufacturer, is_new
FROM installer_dim
JOIN (SELECT installer_name, min(reported_at) >= TIMESTAMPTZ '2019-01-01 00:00:00+00' AS is_new
      FROM valid_installs GROUP BY ALL) USING (installer_name)
