SELECT *, count(*) FILTER (is_kept) OVER (PARTITION BY region_name) AS kept_rows
FROM (SELECT region_name, percent_covered, count_qualified,
             count(*) OVER (PARTITION BY region_name) AS key_rows, key_rows > 1 AS is_repeated,
             coalesce(key_rows = 1 OR percent_covered > 5, false) AS is_kept
      FROM raw_rooftops)
