-- How long the beer took to cover half and three quarters of each large step.
WITH steps AS (
  SELECT log_id, changed_at, batch_id, pill_device_id,
         (try_cast(new_value AS DECIMAL(37, 20)) - try_cast(old_value AS DECIMAL(37, 20)))::VARCHAR::DOUBLE
           AS step_c
  FROM control_log
  JOIN batches ON temp_controller_device_id = device_id AND start_date <= changed_at
  WHERE action = 'set_target_temperature' AND abs(step_c) >= 2.5
    AND regexp_full_match(old_value, '-?\d+(\.\d+)?') AND regexp_full_match(new_value, '-?\d+(\.\d+)?')
  QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY start_date DESC, batch_id DESC) = 1
), started AS (
  SELECT *, (SELECT arg_max(temperature_c, time_utc) FROM pill_readings
             WHERE device_id = pill_device_id
               AND time_utc >= changed_at - INTERVAL 2 HOUR AND time_utc <= changed_at) AS start_temp_c
  FROM steps
), moves AS (
  SELECT s.*, (epoch_us(time_utc) - epoch_us(changed_at)) / 3.6e9 AS hours,
         if(step_c > 0, temperature_c - start_temp_c, start_temp_c - temperature_c) AS moved
  FROM started s
  LEFT JOIN pill_readings
    ON device_id = pill_device_id AND time_utc > changed_at AND time_utc <= changed_at + INTERVAL 72 HOUR
)
SELECT log_id, batch_id, step_c, start_temp_c,
       min(hours) FILTER (moved >= abs(step_c) * 0.5) AS half_hours,
       min(hours) FILTER (moved >= abs(step_c) * 0.75) AS most_hours
FROM moves
GROUP BY ALL
