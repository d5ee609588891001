-- Install reports in valid zips, with the place of their zip.
-- uses: repaired_installs, zipcode_dim
SELECT * EXCLUDE (raw_zip) FROM repaired_installs JOIN zipcode_dim USING (zip_code)
