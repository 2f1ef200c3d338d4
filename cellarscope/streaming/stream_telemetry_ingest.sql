-- The first item of each sensor, device and instant.
SELECT sensor, device_id, time_utc, temperature_c, if(sensor = 'pill', gravity_sg, NULL) AS gravity_sg,
       if(sensor = 'controller', target_temperature_c, NULL) AS target_temperature_c
FROM {{telemetry_items}}
WHERE usable AND arrival = 1
