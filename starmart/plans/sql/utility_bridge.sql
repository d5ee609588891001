-- uses: served_zips, zipcode_dim
SELECT * FROM served_zips WHERE zip_code IN (SELECT zip_code FROM zipcode_dim)
