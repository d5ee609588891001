-- uses: zip_distances, valid_installs
SELECT d.zip_code, count(DISTINCT other_zip) AS nearby_zips, count(i.zip_code) AS install_rows,
       count(DISTINCT nullif(installer_name, '-9999')) AS installers
FROM zip_distances AS d LEFT JOIN valid_installs AS i ON i.zip_code = other_zip
WHERE km <= 25
GROUP BY d.zip_code
