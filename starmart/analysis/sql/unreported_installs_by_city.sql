-- uses: current_reports, zipcode_dim
SELECT city_name, state_name, count(*) AS zips, sum(seen)::BIGINT AS seen_installs,
       sum(coalesce(reported, 0))::BIGINT AS reported_systems,
       sum(greatest(seen - coalesce(reported, 0), 0))::BIGINT AS unreported_installs,
       unreported_installs / nullif(seen_installs, 0) AS unreported_share
FROM (SELECT region_name AS zip_code, sum(existing_installs_count) AS seen
      FROM (SELECT * FROM raw_rooftops
            QUALIFY count(*) OVER (PARTITION BY region_name) = 1 OR percent_covered > 5)
      GROUP BY region_name)
JOIN zipcode_dim USING (zip_code)
LEFT JOIN (SELECT zip_code, count(*) AS reported FROM current_reports GROUP BY zip_code)
    USING (zip_code)
WHERE seen IS NOT NULL
GROUP BY city_name, state_name
