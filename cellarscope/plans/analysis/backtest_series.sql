-- How many readings each of a batch's devices had made by each replayed day, and the last of them.
WITH seen AS (
  SELECT batch_id, cutoff, role, device, start_date, count(time_utc) AS points, max(time_utc) AS last_at
  FROM (FROM {{replay_cutoffs}},
             (VALUES ('pill', pill_device_id), ('controller', temp_controller_device_id)) d(role, device))
  LEFT JOIN {{device_readings}} ON sensor = role AND device_id = device AND time_utc <= cutoff
  WHERE device IS NOT NULL
  GROUP BY ALL
)
SELECT batch_id, cutoff, role AS sensor, device AS device_id,
       ((epoch_us(cutoff) - epoch_us(start_date)) / 8.64e10)::INT AS day, points, last_at,
       points - lag(points, 1, 0) OVER days AS new_points, lag(last_at) OVER days AS previous_at
FROM seen
WINDOW days AS (PARTITION BY batch_id, role ORDER BY cutoff)
