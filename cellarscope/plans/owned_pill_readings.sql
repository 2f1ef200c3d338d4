-- A batch owns its pill's readings until that pill's next later start.
WITH periods AS (
  SELECT b.*, (SELECT min(n.start_date) FROM batches n
               WHERE n.pill_device_id = b.pill_device_id AND n.start_date > b.start_date) AS ends
  FROM batches b
)
SELECT b.batch_id, b.start_date, b.temp_controller_device_id, r.*
FROM periods b
JOIN pill_readings r ON r.device_id = b.pill_device_id
WHERE r.time_utc >= b.start_date AND (b.ends IS NULL OR r.time_utc < b.ends)
