-- uses: top_city_scorecard
SELECT city_name, state_name, average_bill FROM top_city_scorecard WHERE average_bill IS NOT NULL
