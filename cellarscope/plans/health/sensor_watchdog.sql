-- The sensors of active batches without a reading in the last six hours.
WITH heard AS (
  SELECT batch_id, sensor, device_id,
         (SELECT max(time_utc) FROM {{device_readings}} r
          WHERE r.sensor = d.sensor AND r.device_id = d.device_id AND time_utc <= {{as_of}}) AS last_at
  FROM batches,
       (VALUES ('pill', pill_device_id), ('controller', temp_controller_device_id)) d(sensor, device_id)
  WHERE status = 'active' AND device_id IS NOT NULL
)
SELECT *, (epoch_us({{as_of}}) - epoch_us(last_at)) / 3.6e9 AS silent_hours,
       if(last_at IS NULL, 'never_reported', 'silent') AS reason
FROM heard
WHERE last_at IS NULL OR silent_hours > 6
