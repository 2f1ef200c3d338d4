-- The last item of each pill and instant, where it is new or differs from the stored reading.
SELECT device_id, time_utc, if(s.id IS NULL, 'inserted', 'updated') AS change,
       i.temperature_c, i.gravity_sg,
       s.temperature_c AS old_temperature_c, s.gravity_sg AS old_gravity_sg
FROM {{telemetry_items}} i
LEFT JOIN pill_readings s USING (device_id, time_utc)
WHERE sensor = 'pill' AND usable AND arrival = arrivals
  AND (s.id IS NULL OR i.temperature_c IS DISTINCT FROM s.temperature_c
       OR i.gravity_sg IS DISTINCT FROM s.gravity_sg)
