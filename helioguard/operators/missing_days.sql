-- Days without data from each plant's first day through 2024-04-01.
WITH days AS (SELECT DISTINCT plant_id, CAST(ts AS DATE) AS d FROM readings),
     spans AS (SELECT plant_id, min(d) AS first_day FROM days GROUP BY plant_id),
     calendar AS (
       SELECT plant_id, CAST(unnest(generate_series(first_day, DATE '2024-04-01', INTERVAL 1 DAY)) AS DATE) AS missing_date
       FROM spans WHERE first_day <= DATE '2024-04-01')
SELECT c.plant_id, c.missing_date
FROM calendar c ANTI JOIN days d ON c.plant_id = d.plant_id AND c.missing_date = d.d
