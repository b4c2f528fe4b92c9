-- First and last time of day (microseconds) and row count per plant and day.
SELECT plant_id, CAST(ts AS DATE) AS inventory_date,
       min(epoch_us(ts) - epoch_us(date_trunc('day', ts))) AS min_time,
       max(epoch_us(ts) - epoch_us(date_trunc('day', ts))) AS max_time,
       count(*) AS row_count
FROM readings
GROUP BY ALL
