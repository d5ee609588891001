-- uses: valid_installs
SELECT state_name, date_trunc('month', make_timestamp(epoch_us(reported_at)))::DATE AS month_start,
       count(DISTINCT report_id) AS reports,
       count(DISTINCT report_id) FILTER (customer_segment = 'RES') AS residential_reports,
       count(DISTINCT report_id) FILTER (battery_system = 1) AS battery_reports
FROM valid_installs
GROUP BY ALL
