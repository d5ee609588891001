-- The census figures of every row, not validated.
SELECT geo_id, median_age, housing_units, median_income, owner_occupied_housing_units,
       occupied_housing_units,
       dwellings_1_units_detached + dwellings_1_units_attached + dwellings_2_units
           + dwellings_3_to_4_units AS family_homes,
       bachelors_degree_2,
       different_house_year_ago_different_city + different_house_year_ago_same_city
           AS moved_recently
FROM raw_census
