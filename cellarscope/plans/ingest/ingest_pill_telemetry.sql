-- The first item of each pill and instant that is not stored yet.
SELECT i.device_id, time_utc, temperature_c, gravity_sg, gravity_velocity_sg_per_day,
       battery_percent, rssi_dbm, d.device_name AS paired_temp_controller
FROM {{telemetry_items}} i
ANTI JOIN pill_readings USING (device_id, time_utc)
LEFT JOIN devices d ON d.device_id = i.temp_controller_device_id
WHERE sensor = 'pill' AND usable AND arrival = 1
