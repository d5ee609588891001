-- uses: utility_by_zip, installs_by_zip, census_by_zip, rooftops_by_zip
SELECT zip_code, percent_qualified AS percent_qualified_bldgs,
       number_of_panels_total AS number_potential_panels, kw_median, potential_installs,
       median_income, median_age, whole[1] AS occupied_housing_units,
       whole[2] AS owner_occupied_housing_units, whole[3] AS family_homes, whole[4] AS collegiates,
       whole[5] AS moved_recently, average_yearly_bill AS average_yearly_electric_bill,
       average_yearly_kwh AS average_yearly_kwh_used, primary_installer_id,
       battery_system_fraction, mean_annual_feedin_tariff
FROM utility_by_zip
FULL JOIN installs_by_zip USING (zip_code)
FULL JOIN (SELECT *, [if(n = trunc(n), TRY_CAST(n AS BIGINT), NULL)
                      FOR n IN [occupied_housing_units, owner_occupied_housing_units, family_homes,
                                bachelors_degree_2, moved_recently]] AS whole
           FROM census_by_zip) USING (zip_code)
FULL JOIN rooftops_by_zip USING (zip_code)
