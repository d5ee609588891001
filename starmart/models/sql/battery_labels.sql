-- The systems that the battery model scores, with their split and label.
-- uses: current_reports
SELECT system_id,
       CASE WHEN label IS NULL THEN 'unlabelled' WHEN system_id % 5 = 0 THEN 'test' ELSE 'train' END
           AS split,
       label AS battery_system
FROM (SELECT *, if(battery_system IN (0, 1), battery_system, NULL) AS label FROM current_reports)
