SELECT utility_number, column_name, value
FROM (UNPIVOT raw_utility_sales ON res_revenue_kusd, res_sales_mwh, res_customers
      INTO NAME column_name VALUE value)
WHERE value <> '.' AND NOT regexp_full_match(value, ' *-?[0-9]+(\.[0-9]+)? *')
