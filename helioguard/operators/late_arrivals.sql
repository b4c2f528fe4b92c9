-- Rows measured more than a day before their batch date, per plant and batch.
WITH r AS (SELECT *, strptime(CAST(batch_id AS VARCHAR), '%Y%m%d')::DATE AS batch_date FROM readings)
SELECT plant_id, batch_id, count(*) AS late_rows, min(ts) AS oldest_ts,
       CAST(date_diff('day', CAST(min(ts) AS DATE), any_value(batch_date)) AS INTEGER) AS max_lag_days
FROM r
WHERE CAST(ts AS DATE) < batch_date - INTERVAL 1 DAY
GROUP BY plant_id, batch_id
