-- The mean gap of the simultaneous pairs since the beer settled, twelve hours back at most.
WITH windows AS (
  SELECT d.*, greatest(
           coalesce((SELECT max(changed_at) FROM control_log
                     WHERE device_id = d.temp_controller_device_id
                       AND action = 'set_target_temperature' AND changed_at <= d.cutoff),
                    start_date) + INTERVAL 2 HOUR,
           cutoff - INTERVAL 12 HOUR) AS window_start
  FROM {{replay_cutoffs}} d
)
SELECT batch_id, cutoff, window_start,
       count(c.id) AS stable_gap_points, avg(p.temperature_c - c.temperature_c) AS stable_gap_c,
       count(c.id) FILTER (c.time_utc <= cutoff) AS strict_gap_points,
       avg(p.temperature_c - c.temperature_c) FILTER (c.time_utc <= cutoff) AS strict_gap_c
FROM windows w
LEFT JOIN pill_readings p
  ON p.device_id = w.pill_device_id AND p.time_utc BETWEEN window_start AND cutoff
LEFT JOIN temp_controller_readings c
  ON c.device_id = w.temp_controller_device_id
 AND epoch_us(c.time_utc) >= epoch_us(p.time_utc) - 600000000
 AND epoch_us(c.time_utc) <= epoch_us(p.time_utc) + 600000000
GROUP BY ALL
