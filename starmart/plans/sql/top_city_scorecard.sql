-- uses: top_cities_by_installs, city_figures
SELECT rank, city_name, state_name, city_name || ', ' || state_name AS city_label,
       top.potential_installs, average_bill, average_median_income
FROM top_cities_by_installs AS top LEFT JOIN city_figures USING (city_name, state_name)
WHERE rank <= 10
