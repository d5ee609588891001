SELECT utility_number, service_type, state, parsed[1] AS res_revenue_kusd,
       parsed[2] AS res_sales_mwh, parsed[3] AS res_customers,
       len([c FOR c IN cells IF c IS NULL OR c = '.'])::INT AS missing_cells,
       (3 - list_count(parsed) - missing_cells)::INT AS junk_cells
FROM (SELECT *, [res_revenue_kusd, res_sales_mwh, res_customers] AS cells,
             [TRY_CAST(regexp_extract(c, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE)
              FOR c IN cells] AS parsed
      FROM raw_utility_sales)
