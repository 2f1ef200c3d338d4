-- The readings of both sensors that name a device.
SELECT 'pill' AS sensor, * FROM pill_readings WHERE device_id IS NOT NULL
UNION ALL BY NAME
SELECT 'controller' AS sensor, * FROM temp_controller_readings WHERE device_id IS NOT NULL
