-- uses: valid_installs, zip_install_metrics
SELECT zip_code,
       CASE WHEN earlier_rows IS NULL THEN 'inserted'
            WHEN earlier_rows = install_rows THEN 'untouched' ELSE 'updated' END AS change,
       m.* EXCLUDE (zip_code), previous_installer_name
FROM zip_install_metrics AS m
LEFT JOIN (SELECT zip_code, sum(n) AS earlier_rows,
                  first(installer_name ORDER BY n DESC, installer_name)
                      FILTER (installer_name IS NOT NULL) AS previous_installer_name
           FROM (SELECT zip_code, installer_name, count(*) AS n FROM valid_installs
                 WHERE reported_at < TIMESTAMPTZ '2019-01-01 00:00:00+00' GROUP BY ALL)
           GROUP BY ALL) USING (zip_code)
