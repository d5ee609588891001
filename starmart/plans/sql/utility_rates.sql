-- uses: sales_lines, served_zips
SELECT DISTINCT zip_code, utility_number, utility_name, service_type, ownership,
       res_revenue_kusd * 1000 / nullif(res_customers, 0) AS average_yearly_bill,
       res_sales_mwh * 1000 / nullif(res_customers, 0) AS average_yearly_kwh, res_rate,
       average_yearly_bill / nullif(average_yearly_kwh, 0) AS res_rate_recalc
FROM sales_lines JOIN served_zips ON eiaid = utility_number
