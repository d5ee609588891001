-- uses: city_figures
SELECT (row_number() OVER (ORDER BY potential_installs DESC, city_name, state_name))::INT AS rank,
       city_name, state_name, potential_installs
FROM city_figures
WHERE potential_installs IS NOT NULL
QUALIFY rank <= 100
