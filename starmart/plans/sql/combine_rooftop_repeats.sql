-- uses: zipcode_dim
SELECT region_name AS zip_code, count(*) AS pieces,
       if(sum(percent_covered) > 100, 100, sum(percent_covered)) AS percent_covered,
       max(percent_qualified) FILTER (place = 1) AS percent_qualified,
       sum(number_of_panels_total)::BIGINT AS number_of_panels_total,
       max(kw_median) FILTER (place = 1) AS kw_median,
       sum(count_qualified - existing_installs_count)::BIGINT AS potential_installs
FROM (SELECT *, row_number() OVER (
                    PARTITION BY region_name
                    ORDER BY percent_covered DESC, kw_median DESC, percent_qualified DESC) AS place
      FROM (SELECT DISTINCT * FROM raw_rooftops))
WHERE region_name IN (SELECT zip_code FROM zipcode_dim)
GROUP BY region_name
