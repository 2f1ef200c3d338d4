-- The mean gravity of each whole hour since a batch's start: the points that its curve is fitted to.
SELECT batch_id, (epoch_us(time_utc) - epoch_us(start_date)) // 3600000000 AS hour,
       avg(gravity_sg) AS gravity
FROM {{owned_pill_readings}}
WHERE gravity_sg IS NOT NULL
GROUP BY ALL
