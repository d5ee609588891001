SELECT report_id, install_year, price_per_watt, q1 - 1.5 * (q3 - q1) AS lower_fence,
       q3 + 1.5 * (q3 - q1) AS upper_fence
FROM (SELECT *, quantile_cont(price_per_watt, 0.25) OVER (PARTITION BY install_year) AS q1,
             quantile_cont(price_per_watt, 0.75) OVER (PARTITION BY install_year) AS q3
      FROM (SELECT report_id, year(installation_date)::INT AS install_year,
                   installed_price / (1000 * system_size_kw) AS price_per_watt
            FROM raw_installs
            WHERE customer_segment = 'RES' AND installation_date IS NOT NULL
                AND installed_price > 0 AND system_size_kw > 0))
WHERE price_per_watt < lower_fence OR price_per_watt > upper_fence
