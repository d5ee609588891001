-- The response and the three predictors of the adoption regression, one row per zip.
-- uses: zipcode_dim, valid_installs
SELECT 1000 * coalesce(n, 0) / owner_occupied_housing_units AS response,
       median_income / 10000 AS income, median_age AS age,
       bachelors_degree_2 / total_pop AS degree_share
FROM raw_census
JOIN zipcode_dim ON zip_code = geo_id
LEFT JOIN (SELECT zip_code, count(*) AS n FROM valid_installs WHERE customer_segment = 'RES'
           GROUP BY ALL) USING (zip_code)
WHERE owner_occupied_housing_units >= 100 AND total_pop > 0
    AND median_income + median_age + bachelors_degree_2 IS NOT NULL
