-- The fact table summed or averaged for every city.
-- uses: metrics_fact, zipcode_dim
SELECT city_name, state_name, sum(potential_installs)::BIGINT AS potential_installs,
       sum(kw_median) AS solar_potential, avg(average_yearly_electric_bill) AS average_bill,
       avg(median_income) AS average_median_income
FROM metrics_fact JOIN zipcode_dim USING (zip_code)
GROUP BY ALL
