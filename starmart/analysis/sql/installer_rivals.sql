-- uses: valid_installs
WITH territory AS (
    SELECT *, count(*) OVER (PARTITION BY installer_name) AS zips
    FROM (SELECT zip_code, installer_name FROM valid_installs WHERE installer_name <> '-9999'
          GROUP BY zip_code, installer_name
          QUALIFY 20 * count(*) >= sum(count(*)) OVER (PARTITION BY zip_code))
)
SELECT a.installer_name AS installer_a, b.installer_name AS installer_b, a.zips AS zips_a,
       b.zips AS zips_b, count(*) AS shared_zips,
       count(*) / (a.zips + b.zips - count(*)) AS overlap
FROM territory AS a JOIN territory AS b USING (zip_code)
WHERE a.installer_name < b.installer_name
GROUP BY a.installer_name, b.installer_name, a.zips, b.zips
HAVING count(*) >= 2
