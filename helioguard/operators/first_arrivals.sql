-- Earliest arrival (lowest raw_id) of every plant and timestamp.
SELECT * EXCLUDE (rn)
FROM (SELECT *, row_number() OVER (PARTITION BY plant_id, ts ORDER BY raw_id) AS rn FROM readings)
WHERE rn = 1
