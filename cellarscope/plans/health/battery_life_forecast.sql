-- The least-squares drain of each active batch's pill.
SELECT batch_id, count(id) AS points, arg_max(r.battery_percent, time_utc) AS battery_percent,
       CASE WHEN points < 3 THEN NULL
            WHEN count(DISTINCT r.battery_percent) = 1 THEN 0
            ELSE -regr_slope(r.battery_percent, (epoch_us(time_utc) - epoch_us(start_date)) / 8.64e10)
       END AS drain_per_day,
       if(drain_per_day > 0.01, arg_max(r.battery_percent, time_utc) / drain_per_day, NULL) AS days_left
FROM batches
LEFT JOIN pill_readings r
  ON device_id = pill_device_id AND r.battery_percent IS NOT NULL
 AND time_utc BETWEEN start_date AND {{as_of}}
WHERE status = 'active'
GROUP BY batch_id
