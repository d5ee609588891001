-- uses: zip_install_metrics, installer_dim
SELECT m.* EXCLUDE (install_rows), installer_id AS primary_installer_id
FROM zip_install_metrics AS m LEFT JOIN installer_dim ON installer_name = primary_installer_name
