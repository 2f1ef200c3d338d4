-- Each owned pill reading with every reading of its controller within ten minutes.
SELECT p.batch_id, p.time_utc AS pill_time, c.time_utc AS controller_time,
       p.temperature_c - c.temperature_c AS gap_c, c.target_temperature_c AS target_c
FROM {{owned_pill_readings}} p
JOIN temp_controller_readings c
  ON c.device_id = p.temp_controller_device_id
 AND epoch_us(c.time_utc) >= epoch_us(p.time_utc) - 600000000
 AND epoch_us(c.time_utc) <= epoch_us(p.time_utc) + 600000000
