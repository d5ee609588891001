-- uses: city_figures
SELECT (row_number() OVER (ORDER BY solar_potential DESC, city_name, state_name))::INT AS rank,
       city_name, state_name, solar_potential
FROM city_figures
WHERE solar_potential IS NOT NULL
QUALIFY rank <= 100
