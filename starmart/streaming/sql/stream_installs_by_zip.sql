-- uses: zip_install_metrics
SELECT * FROM zip_install_metrics
