-- uses: metrics_fact
SELECT row_number() OVER (
           ORDER BY zip_code, percent_qualified_bldgs NULLS FIRST,
                    number_potential_panels NULLS FIRST, kw_median NULLS FIRST,
                    potential_installs NULLS FIRST) - 1 AS id,
       *
FROM metrics_fact
