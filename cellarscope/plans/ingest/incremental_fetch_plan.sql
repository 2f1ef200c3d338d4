-- Where each active batch's fetch would resume, and the offered instants it would keep or miss.
WITH stored AS {{device_readings}},
plan AS (
  SELECT batch_id, sensor, device_id,
         coalesce((SELECT max(time_utc) FROM stored s
                   WHERE s.sensor = d.sensor AND s.device_id = d.device_id), start_date) AS fetch_after
  FROM batches,
       (VALUES ('pill', pill_device_id), ('controller', temp_controller_device_id)) d(sensor, device_id)
  WHERE status = 'active' AND device_id IS NOT NULL
), offers AS (
  SELECT DISTINCT batch_id, sensor, time_utc, s.id IS NOT NULL AS is_stored
  FROM {{telemetry_items}}
  LEFT JOIN stored s USING (sensor, device_id, time_utc)
  WHERE usable
)
SELECT batch_id, sensor, device_id, fetch_after, count(time_utc) AS offered,
       count(*) FILTER (time_utc > fetch_after) AS newer,
       count(*) FILTER (time_utc <= fetch_after AND NOT is_stored) AS missed
FROM plan
LEFT JOIN offers USING (batch_id, sensor)
GROUP BY ALL
