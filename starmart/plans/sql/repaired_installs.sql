-- Every install report with its zip stripped, cut and padded, and the typed zip as raw_zip.
SELECT * EXCLUDE (cut) REPLACE (
           CASE WHEN cut[1] IN ('+', '-') THEN cut[1] || lpad(cut[2:], 4, '0')
                ELSE lpad(cut, 5, '0') END AS zip_code),
       zip_code AS raw_zip
FROM (SELECT *, left(regexp_replace(zip_code, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'), 5)
                    AS cut
      FROM raw_installs)
