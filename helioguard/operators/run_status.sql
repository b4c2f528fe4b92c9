-- Active runs load files; the next two idle runs are preserved; the rest are inactive.
WITH r AS (
  SELECT DISTINCT plant_id, run_number, files_count, started_at FROM runs),
w AS (
  SELECT *,
         max(CASE WHEN files_count >= 1 THEN run_number END)
           OVER (PARTITION BY plant_id ORDER BY run_number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_run,
         max(CASE WHEN files_count >= 1 THEN started_at END)
           OVER (PARTITION BY plant_id ORDER BY run_number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_active
  FROM r)
SELECT plant_id, run_number, files_count,
       CASE WHEN files_count >= 1 THEN 'ACTIVA'
            WHEN run_number - last_run BETWEEN 1 AND 2 THEN 'PRESERVADA'
            ELSE 'SIN_ACTIVIDAD' END AS status,
       last_active
FROM w
