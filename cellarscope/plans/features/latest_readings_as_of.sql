-- Both devices' latest readings at each scheduled run.
SELECT batch_id, run_at, (epoch_us(run_at) - epoch_us(start_date)) / 3.6e9 AS hours_since_start,
       p.gravity_sg, p.temperature_c AS pill_temp_c,
       (epoch_us(run_at) - epoch_us(p.time_utc)) / 3.6e9 AS pill_stale_hours,
       charged.battery_percent, c.temperature_c AS controller_temp_c,
       c.target_temperature_c AS target_c,
       (epoch_us(run_at) - epoch_us(c.time_utc)) / 3.6e9 AS controller_stale_hours,
       p.temperature_c - c.temperature_c AS temp_difference_c
FROM {{batch_runs}} r
ASOF LEFT JOIN pill_readings p ON p.device_id = r.pill_device_id AND r.run_at >= p.time_utc
ASOF LEFT JOIN (FROM pill_readings WHERE battery_percent IS NOT NULL) charged
  ON charged.device_id = r.pill_device_id AND r.run_at >= charged.time_utc
ASOF LEFT JOIN temp_controller_readings c
  ON c.device_id = r.temp_controller_device_id AND r.run_at >= c.time_utc
