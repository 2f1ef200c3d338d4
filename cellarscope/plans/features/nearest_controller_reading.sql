-- Each owned pill reading with the nearer of the controller readings before and after it.
WITH beer AS {{owned_pill_readings}},
candidates AS (
  SELECT p, c FROM beer p
  ASOF JOIN temp_controller_readings c
    ON c.device_id = p.temp_controller_device_id AND p.time_utc >= c.time_utc
  UNION ALL
  SELECT p, c FROM beer p
  ASOF JOIN temp_controller_readings c
    ON c.device_id = p.temp_controller_device_id AND p.time_utc < c.time_utc
)
SELECT p.batch_id, p.time_utc AS pill_time, c.time_utc AS controller_time,
       (epoch_us(c.time_utc) - epoch_us(p.time_utc)) / 1e6 AS offset_seconds,
       p.temperature_c - c.temperature_c AS gap_c, c.target_temperature_c AS target_c
FROM candidates
QUALIFY row_number() OVER (PARTITION BY p.batch_id, p.id ORDER BY abs(offset_seconds), c.time_utc) = 1
