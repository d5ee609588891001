-- uses: sales_lines
SELECT utility_number, coalesce(lines, 0) AS report_lines, coalesce(links, 0) AS lookup_rows,
       implied_rate, published_rate, implied_rate / published_rate AS rate_ratio
FROM (SELECT utility_number, count(*) AS lines,
             sum(res_revenue_kusd) FILTER (res_sales_mwh IS NOT NULL)
                 / nullif(sum(res_sales_mwh) FILTER (res_revenue_kusd IS NOT NULL), 0)
                 AS implied_rate
      FROM sales_lines GROUP BY ALL)
FULL JOIN (SELECT eiaid AS utility_number, count(*) AS links,
                  avg(res_rate) FILTER (res_rate > 0) AS published_rate
           FROM raw_utility_zips GROUP BY ALL) USING (utility_number)
WHERE utility_number IS NOT NULL
