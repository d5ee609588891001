SELECT 'residential' AS condition, count(*) FILTER (customer_segment = 'RES') AS matching_rows,
       count(*) AS total_rows
FROM raw_installs
UNION ALL
SELECT 'installer_unknown', count(*) FILTER (self_installed = -9999 AND installer_name = '-9999'),
       count(*)
FROM raw_installs
UNION ALL
SELECT 'revenue_not_filed', count(*) FILTER (res_revenue_kusd = '.'), count(*)
FROM raw_utility_sales
UNION ALL
SELECT 'decommissioned', count(*) FILTER (decommissioned), count(*) FROM raw_zipcodes
