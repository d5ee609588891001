-- uses: current_reports, zipcode_dim, utility_by_zip
WITH homes AS (
    SELECT (city_name, state_name) AS city, city_name, state_name, installed_price,
           average_yearly_bill AS bill, greatest(feedin_tariff, 0) AS payment,
           greatest(feedin_tariff_years, 1) AS duration
    FROM current_reports JOIN zipcode_dim USING (zip_code) JOIN utility_by_zip USING (zip_code)
    WHERE customer_segment = 'RES' AND installed_price > 0 AND average_yearly_bill > 0
), moments AS (
    SELECT city, duration AS elapsed FROM homes UNION SELECT city, 0 FROM homes
), progress AS (
    SELECT city_name, state_name, elapsed, count(*) AS systems,
           avg(bill + payment) AS yearly_saving,
           quantile_cont(installed_price, 0.5) AS median_price,
           avg(bill * elapsed + payment * least(elapsed, duration)) AS earned,
           avg(bill + if(duration > elapsed, payment, 0)) AS rate
    FROM homes JOIN moments ON homes.city IS NOT DISTINCT FROM moments.city
    GROUP BY city_name, state_name, elapsed
)
SELECT city_name, state_name, systems, yearly_saving, median_price,
       elapsed + (median_price - earned) / rate AS payback_years
FROM progress WHERE earned < median_price
QUALIFY elapsed = max(elapsed) OVER (PARTITION BY city_name, state_name)
