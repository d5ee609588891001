-- uses: utility_by_zip, installs_by_zip, census_by_zip, rooftops_by_zip
SELECT join_type, zip_code, average_yearly_bill, battery_system_fraction, median_income,
       potential_installs
FROM (SELECT 'outer' AS join_type, * FROM utility_by_zip FULL JOIN installs_by_zip USING (zip_code)
      FULL JOIN census_by_zip USING (zip_code) FULL JOIN rooftops_by_zip USING (zip_code)
      UNION ALL BY NAME
      SELECT 'inner' AS join_type, * FROM utility_by_zip JOIN installs_by_zip USING (zip_code)
      JOIN census_by_zip USING (zip_code) JOIN rooftops_by_zip USING (zip_code)
      UNION ALL BY NAME
      SELECT 'left' AS join_type, * FROM utility_by_zip LEFT JOIN installs_by_zip USING (zip_code)
      LEFT JOIN census_by_zip USING (zip_code) LEFT JOIN rooftops_by_zip USING (zip_code)
      UNION ALL BY NAME
      SELECT 'right' AS join_type, * FROM utility_by_zip RIGHT JOIN installs_by_zip USING (zip_code)
      RIGHT JOIN census_by_zip USING (zip_code) RIGHT JOIN rooftops_by_zip USING (zip_code))
