-- uses: utility_bridge, sales_lines
SELECT zip_code,
       1000 * coalesce(sum(res_revenue_kusd), 0) / nullif(sum(res_customers), 0)
           AS average_yearly_bill,
       1000 * coalesce(sum(res_sales_mwh), 0) / nullif(sum(res_customers), 0) AS average_yearly_kwh,
       first(utility_name ORDER BY names DESC, utility_name) FILTER (utility_name IS NOT NULL)
           AS utility_name,
       first(service_type ORDER BY services DESC, service_type) FILTER (service_type IS NOT NULL)
           AS service_type,
       first(ownership ORDER BY owners DESC, ownership) FILTER (ownership IS NOT NULL) AS ownership
FROM (SELECT *, count(*) OVER (PARTITION BY zip_code, utility_name) AS names,
             count(*) OVER (PARTITION BY zip_code, service_type) AS services,
             count(*) OVER (PARTITION BY zip_code, ownership) AS owners
      FROM utility_bridge JOIN sales_lines ON eiaid = utility_number)
GROUP BY zip_code
