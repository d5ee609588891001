SELECT lpad(zipcode, 5, '0') AS zip_code, city AS city_name, state AS state_name,
       lat AS latitude, lng AS longitude
FROM raw_zipcodes
WHERE NOT decommissioned
