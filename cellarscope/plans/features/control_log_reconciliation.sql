-- The first reading within two hours of each order that shows the ordered target.
WITH orders AS (
  SELECT *, if(regexp_full_match(new_value, '-?\d+(\.\d+)?'), new_value, NULL) AS ordered
  FROM control_log
  WHERE action = 'set_target_temperature'
), answered AS (
  SELECT log_id, o.device_id, changed_at, ordered, count(r.id) AS readings,
         min(time_utc) FILTER (round(target_temperature_c::VARCHAR::DECIMAL(38, 20), 1)
                               = round(ordered::DECIMAL(38, 20), 1)) AS confirmed_at
  FROM orders o
  LEFT JOIN temp_controller_readings r
    ON r.device_id = o.device_id AND target_temperature_c IS NOT NULL
   AND time_utc >= changed_at AND time_utc <= changed_at + INTERVAL 2 HOUR
  GROUP BY ALL
)
SELECT log_id, ordered::DOUBLE AS ordered_c,
       CASE WHEN device_id IS NULL OR changed_at IS NULL OR ordered IS NULL THEN 'unusable'
            WHEN readings = 0 THEN 'no_readings'
            WHEN confirmed_at IS NOT NULL THEN 'confirmed'
            ELSE 'not_applied' END AS outcome,
       confirmed_at, (epoch_us(confirmed_at) - epoch_us(changed_at)) / 6e7 AS delay_minutes
FROM answered
