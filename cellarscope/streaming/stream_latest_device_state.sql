-- Each device's latest reading and last known battery.
SELECT sensor, device_id, max(time_utc) AS last_at,
       arg_max_null(temperature_c, time_utc) AS temperature_c,
       arg_max_null(gravity_sg, time_utc) AS gravity_sg,
       arg_max_null(target_temperature_c, time_utc) AS target_temperature_c,
       arg_max(battery_percent, time_utc) AS battery_percent, count(*) AS readings
FROM {{device_readings}}
GROUP BY ALL
