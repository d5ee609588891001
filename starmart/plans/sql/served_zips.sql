-- The utility lookup with padded zips, not validated.
SELECT CASE WHEN length(zip) >= 5 THEN zip
            WHEN zip[1] IN ('+', '-') THEN zip[1] || lpad(zip[2:], 4, '0')
            ELSE lpad(zip, 5, '0') END AS zip_code,
       eiaid, res_rate, source_file
FROM raw_utility_zips
