-- uses: rooftops_by_zip
SELECT (row_number() OVER (ORDER BY potential DESC, zip_code))::INT AS rank, *
FROM (SELECT zip_code, sum(potential_installs)::BIGINT AS potential
      FROM rooftops_by_zip GROUP BY ALL HAVING potential IS NOT NULL)
QUALIFY rank <= 100
