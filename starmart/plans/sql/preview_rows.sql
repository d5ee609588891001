SELECT side, (row_number() OVER (PARTITION BY side ORDER BY reported_at, report_id))::INT
           AS position,
       report_id, reported_at, zip_code, COLUMNS('^module_manufacturer_')
FROM ((SELECT 'head' AS side, * FROM raw_installs ORDER BY reported_at, report_id LIMIT 5)
      UNION ALL
      (SELECT 'tail', * FROM raw_installs ORDER BY reported_at DESC, report_id DESC LIMIT 5))
