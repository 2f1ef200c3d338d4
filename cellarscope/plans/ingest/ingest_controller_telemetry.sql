-- The first item of each controller and instant that is not stored yet.
SELECT device_id, time_utc, temperature_c, target_temperature_c, rssi_dbm, fetched_at
FROM {{telemetry_items}}
ANTI JOIN temp_controller_readings USING (device_id, time_utc)
WHERE sensor = 'controller' AND usable AND arrival = 1
