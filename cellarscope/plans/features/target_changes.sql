-- The readings at which a controller's target differs from the one before.
WITH numbered AS (
  SELECT device_id, time_utc, target_temperature_c AS new_target_c,
         lag(target_temperature_c) OVER in_order AS old_target_c, row_number() OVER in_order AS place,
         count(*) OVER (PARTITION BY device_id) AS total
  FROM temp_controller_readings
  WHERE device_id IS NOT NULL AND target_temperature_c IS NOT NULL
  WINDOW in_order AS (PARTITION BY device_id ORDER BY time_utc)
)
SELECT device_id, time_utc, old_target_c, new_target_c,
       (epoch_us(lead(time_utc) OVER changes) - epoch_us(time_utc)) / 3.6e9 AS held_hours,
       coalesce(lead(place) OVER changes, total + 1) - place AS readings
FROM numbered
WHERE new_target_c IS DISTINCT FROM old_target_c
WINDOW changes AS (PARTITION BY device_id ORDER BY place)
