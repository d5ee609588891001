-- uses: census_by_zip, valid_installs
SELECT decile, count(*) AS zips, min(median_income) AS lowest_income,
       max(median_income) AS highest_income, sum(owner_occupied_housing_units) AS owner_homes,
       coalesce(sum(n), 0)::BIGINT AS install_rows,
       1000 * install_rows / owner_homes AS installs_per_1000_homes
FROM (SELECT *, (10 * (row_number() OVER (ORDER BY median_income, zip_code) - 1)
                 // count(*) OVER () + 1)::INT AS decile
      FROM census_by_zip WHERE median_income IS NOT NULL AND owner_occupied_housing_units > 0)
LEFT JOIN (SELECT zip_code, count(*) AS n FROM valid_installs WHERE customer_segment = 'RES'
           GROUP BY ALL) USING (zip_code)
GROUP BY decile
