-- uses: stage_zips, metrics_fact, zipcode_dim
SELECT 'unique_keys' AS check_name, dataset,
       count(DISTINCT zip_code) FILTER (length(zip_code) = 5) AS observed,
       count(zip_code) AS expected, observed = expected AS passed
FROM (VALUES ('utility'), ('installs'), ('census'), ('rooftops')) AS datasets (dataset)
LEFT JOIN stage_zips USING (dataset)
GROUP BY dataset
UNION ALL
SELECT 'key_cardinality', 'all_sources', count(DISTINCT zip_code) AS n, 41859, n <= 41859
FROM stage_zips
UNION ALL
SELECT 'referential', 'solar_metrics', count(DISTINCT zip_code) AS n, 0, n = 0
FROM metrics_fact ANTI JOIN zipcode_dim USING (zip_code)
