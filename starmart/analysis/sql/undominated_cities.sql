-- uses: city_figures
WITH cities AS (
    SELECT city_name, state_name, potential_installs, round(average_bill)::BIGINT AS average_bill,
           round(average_median_income)::BIGINT AS average_median_income
    FROM city_figures
    WHERE COLUMNS(* EXCLUDE (solar_potential)) IS NOT NULL
)
SELECT *
FROM cities AS c
ANTI JOIN cities AS rival ON rival.state_name = c.state_name
    AND rival.potential_installs >= c.potential_installs AND rival.average_bill >= c.average_bill
    AND rival.average_median_income >= c.average_median_income
    AND (rival.potential_installs > c.potential_installs OR rival.average_bill > c.average_bill
         OR rival.average_median_income > c.average_median_income)
