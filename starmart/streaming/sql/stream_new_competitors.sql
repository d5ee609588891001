-- uses: valid_installs
SELECT city_name, state_name, installer_name, reported_at AS first_reported_at,
       report_id AS first_report_id, zip_code AS first_zip
FROM valid_installs
WHERE installer_name <> '-9999'
QUALIFY row_number() OVER (
    PARTITION BY city_name, state_name, installer_name ORDER BY reported_at, report_id) = 1
