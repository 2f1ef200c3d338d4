-- Both devices' latest readings at each replayed day.
SELECT d.*, p.time_utc AS pill_at, p.gravity_sg, p.temperature_c AS pill_temp_c,
       c.time_utc AS controller_at, c.temperature_c AS controller_temp_c,
       c.target_temperature_c AS target_c,
       (epoch_us(cutoff) - epoch_us(p.time_utc)) / 3.6e9 AS pill_stale_hours
FROM {{replay_cutoffs}} d
ASOF LEFT JOIN pill_readings p ON p.device_id = d.pill_device_id AND d.cutoff >= p.time_utc
ASOF LEFT JOIN temp_controller_readings c
  ON c.device_id = d.temp_controller_device_id AND d.cutoff >= c.time_utc
