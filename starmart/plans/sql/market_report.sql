-- uses: top_zips_by_installs, top_cities_by_installs, top_cities_by_kw, top_city_scorecard
-- uses: manufacturer_in_top_cities
SELECT 'top_zips_by_installs' AS report, rank, zip_code AS label, potential::DOUBLE AS value,
       NULL::VARCHAR AS module_manufacturer
FROM top_zips_by_installs
UNION ALL
SELECT 'top_cities_by_installs', rank, city_name || ', ' || state_name, potential_installs, NULL
FROM top_cities_by_installs
UNION ALL
SELECT 'top_cities_by_kw', rank, city_name || ', ' || state_name, solar_potential, NULL
FROM top_cities_by_kw
UNION ALL
SELECT 'bill_in_top_cities', rank, city_label, average_bill, NULL
FROM top_city_scorecard WHERE average_bill IS NOT NULL
UNION ALL
SELECT 'income_in_top_cities', rank, city_label, average_median_income, NULL
FROM top_city_scorecard WHERE average_median_income IS NOT NULL
UNION ALL
SELECT 'manufacturer_in_top_cities', rank, city_label, NULL, module_manufacturer
FROM top_city_scorecard JOIN manufacturer_in_top_cities USING (city_name, state_name, city_label)
