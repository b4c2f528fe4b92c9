-- Later arrivals of a plant and timestamp, stamped with the detection time.
SELECT * EXCLUDE (rn), TIMESTAMP '2024-04-01 06:00:00' AS detected_at
FROM (SELECT *, row_number() OVER (PARTITION BY plant_id, ts ORDER BY raw_id) AS rn FROM readings)
WHERE rn > 1
