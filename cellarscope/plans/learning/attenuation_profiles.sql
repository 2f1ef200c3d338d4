-- The attenuation of days 2 to 6 from day 1, for batches with gravity on each of those days.
WITH days AS (
  SELECT batch_id, (epoch_us(time_utc) - epoch_us(start_date)) // 86400000000 AS day,
         avg(gravity_sg) AS gravity
  FROM {{owned_pill_readings}}
  WHERE gravity_sg IS NOT NULL AND day < 6
  GROUP BY ALL
)
SELECT batch_id, [100 * (means[1] - mean) / (means[1] - 1) FOR mean IN means[2:]] AS profile
FROM (SELECT batch_id, list(gravity ORDER BY day) AS means FROM days GROUP BY ALL)
WHERE len(means) = 6 AND means[1] > 1
