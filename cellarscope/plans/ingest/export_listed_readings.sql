-- What the export holds per local day.
WITH keep_list AS (
  SELECT pill_device_id FROM batches WHERE status = 'active' AND pill_device_id IS NOT NULL
)
SELECT timezone('Etc/GMT-7', time_utc)::DATE AS local_day, count(*) AS readings,
       count(DISTINCT device_id) AS devices, min(time_utc) AS first_at, max(time_utc) AS last_at
FROM pill_readings
WHERE device_id IN (FROM keep_list) OR NOT EXISTS (FROM keep_list)
GROUP BY ALL
