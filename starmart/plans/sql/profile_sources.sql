SELECT source, row_count, column_count, distinct_zips,
       distinct_zips + (zips < row_count)::INT AS distinct_zips_with_null,
       row_count - distinct_rows AS duplicate_rows
FROM (SELECT 'raw_zipcodes' AS source, count(*) AS row_count, 6 AS column_count,
             count(DISTINCT zipcode) AS distinct_zips, count(zipcode) AS zips,
             count(DISTINCT t) AS distinct_rows
      FROM raw_zipcodes AS t
      UNION ALL
      SELECT 'raw_installs', count(*), 18, count(DISTINCT zip_code), count(zip_code),
             count(DISTINCT t)
      FROM raw_installs AS t
      UNION ALL
      SELECT 'raw_utility_sales', count(*), 8, NULL, NULL, count(DISTINCT t)
      FROM raw_utility_sales AS t
      UNION ALL
      SELECT 'raw_utility_zips', count(*), 4, count(DISTINCT zip), count(zip), count(DISTINCT t)
      FROM raw_utility_zips AS t
      UNION ALL
      SELECT 'raw_census', count(*), 14, count(DISTINCT geo_id), count(geo_id), count(DISTINCT t)
      FROM raw_census AS t
      UNION ALL
      SELECT 'raw_rooftops', count(*), 7, count(DISTINCT region_name), count(region_name),
             count(DISTINCT t)
      FROM raw_rooftops AS t)
