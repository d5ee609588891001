-- The sales report with numeric measures.
SELECT utility_number, utility_name, service_type, state, ownership,
       TRY_CAST(regexp_extract(COLUMNS('^res_.*'), '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE)
           AS "\0"
FROM raw_utility_sales
