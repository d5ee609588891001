-- The newest report of every system, whatever its zip.
-- uses: repaired_installs
SELECT *
FROM repaired_installs
WHERE system_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY system_id ORDER BY reported_at DESC, report_id DESC) = 1
