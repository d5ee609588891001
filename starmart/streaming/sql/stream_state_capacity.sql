-- uses: current_reports, zipcode_dim
SELECT state_name, count(*) AS systems, count(*) FILTER (battery_system = 1) AS battery_systems,
       coalesce(sum(system_size_kw) FILTER (system_size_kw > 0), 0) AS capacity_kw
FROM current_reports JOIN zipcode_dim USING (zip_code)
GROUP BY state_name
