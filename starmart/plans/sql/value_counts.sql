SELECT column_name, value, count(*) AS row_count,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS rank
FROM (UNPIVOT (SELECT COLUMNS('^(installer_name|module_manufacturer_.|self_installed)$')::VARCHAR
               FROM raw_installs)
      ON COLUMNS(*) INTO NAME column_name VALUE value)
GROUP BY column_name, value
