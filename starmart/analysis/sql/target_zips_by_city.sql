-- uses: rooftops_by_zip, zipcode_dim
SELECT *
FROM (SELECT zip_code, city_name, state_name, (row_number() OVER best)::INT AS zip_rank,
             potential AS potential_installs,
             sum(potential) OVER best / sum(potential) OVER city AS cumulative_share
      FROM (SELECT zip_code, sum(potential_installs)::BIGINT AS potential
            FROM rooftops_by_zip GROUP BY ALL HAVING potential > 0)
      JOIN zipcode_dim USING (zip_code)
      WINDOW city AS (PARTITION BY city_name, state_name),
             best AS (PARTITION BY city_name, state_name ORDER BY potential DESC, zip_code))
QUALIFY zip_rank <= min(zip_rank) FILTER (cumulative_share >= 0.5)
                        OVER (PARTITION BY city_name, state_name)
