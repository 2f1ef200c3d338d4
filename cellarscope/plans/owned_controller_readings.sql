-- A batch owns its controller's readings until that controller's next later start.
WITH periods AS (
  SELECT b.*, (SELECT min(n.start_date) FROM batches n
               WHERE n.temp_controller_device_id = b.temp_controller_device_id
                 AND n.start_date > b.start_date) AS ends
  FROM batches b
)
SELECT b.batch_id, r.*
FROM periods b
JOIN temp_controller_readings r ON r.device_id = b.temp_controller_device_id
WHERE r.time_utc >= b.start_date AND (b.ends IS NULL OR r.time_utc < b.ends)
