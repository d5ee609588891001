-- uses: utility_by_zip, zipcode_dim
SELECT CASE grouping(state_name, city_name) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'nation' END
           AS level,
       state_name, city_name, count(*) AS zips, coalesce(sum(total_pop), 0) AS population,
       sum(occupied_housing_units) AS households,
       sum(occupied_housing_units * average_yearly_kwh) AS yearly_kwh,
       sum(occupied_housing_units * average_yearly_bill) AS yearly_spend
FROM utility_by_zip JOIN zipcode_dim USING (zip_code) JOIN raw_census ON geo_id = zip_code
WHERE average_yearly_kwh IS NOT NULL AND occupied_housing_units IS NOT NULL
GROUP BY ROLLUP (state_name, city_name)
HAVING count(*) > 0
