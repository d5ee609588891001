-- uses: repaired_installs, zipcode_dim
SELECT raw_zip,
       CASE WHEN length(raw_zip) >= 5 THEN raw_zip
            WHEN raw_zip[1] IN ('+', '-') THEN raw_zip[1] || lpad(raw_zip[2:], 4, '0')
            ELSE lpad(raw_zip, 5, '0') END AS padded_zip,
       i.zip_code AS short_zip, coalesce(length(raw_zip) = 5, false) AS has_five_chars,
       z.zip_code IS NOT NULL AS is_valid, count(*) AS row_count
FROM repaired_installs AS i LEFT JOIN zipcode_dim AS z ON i.zip_code = z.zip_code
GROUP BY ALL
