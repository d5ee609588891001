-- uses: top_city_scorecard
SELECT (row_number() OVER (ORDER BY average_median_income DESC, city_name, state_name))::INT
           AS income_rank,
       city_name, state_name, average_median_income
FROM top_city_scorecard
WHERE average_median_income IS NOT NULL
