-- The change of temperature per hour over the 6 hours before each run.
SELECT batch_id, run_at, count(time_utc) AS points,
       (epoch_us(max(time_utc)) - epoch_us(min(time_utc))) / 3.6e9 AS span_hours,
       if(span_hours >= 1,
          (arg_max(temperature_c, time_utc) - arg_min(temperature_c, time_utc)) / span_hours,
          NULL) AS rate_c_per_hour,
       CASE WHEN rate_c_per_hour IS NULL THEN 'unknown'
            WHEN rate_c_per_hour >= 0.05 THEN 'warming'
            WHEN rate_c_per_hour <= -0.05 THEN 'cooling'
            ELSE 'steady' END AS trend
FROM {{batch_runs}}
LEFT JOIN pill_readings
  ON device_id = pill_device_id AND temperature_c IS NOT NULL
 AND time_utc >= run_at - INTERVAL 6 HOUR AND time_utc <= run_at
GROUP BY batch_id, run_at
