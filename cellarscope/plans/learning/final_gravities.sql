-- The batches with early readings, and the median of the closing hours of those that ran their course.
WITH points AS (
  SELECT batch_id, status, gravity_sg, epoch_us(time_utc) - epoch_us(b.start_date) AS age,
         max(age) OVER (PARTITION BY batch_id) AS last_age
  FROM {{owned_pill_readings}}
  JOIN batches b USING (batch_id)
  WHERE gravity_sg IS NOT NULL
)
SELECT batch_id, batch_id % 5 = 0 AS is_test,
       median(gravity_sg) FILTER (status = 'done' AND last_age >= 168 * 3600000000
                                  AND last_age - age <= 12 * 3600000000) AS final_gravity
FROM points
GROUP BY batch_id
HAVING min(age) <= 72 * 3600000000
