SELECT *, count(*) AS copies FROM raw_installs GROUP BY ALL
