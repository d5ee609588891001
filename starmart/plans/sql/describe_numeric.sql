-- uses: metrics_fact
SELECT column_name, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS minimum, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS maximum
-- The added row of nulls keeps every column in the result when the fact is empty.
FROM (SELECT COLUMNS(* EXCLUDE (zip_code, primary_installer_id))::DOUBLE
      FROM (SELECT * FROM metrics_fact UNION ALL BY NAME SELECT NULL::VARCHAR AS zip_code))
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
