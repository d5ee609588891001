-- uses: metrics_fact
SELECT * FROM metrics_fact
