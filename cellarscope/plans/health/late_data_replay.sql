-- The readings that a replay sees at each cutoff, and those among them that were stored by then.
SELECT batch_id, cutoff, count(id) AS replay_points,
       count(id) FILTER (fetched_at <= cutoff) AS known_points,
       arg_max(gravity_sg, time_utc) AS replay_gravity_sg,
       arg_max(gravity_sg, time_utc) FILTER (fetched_at <= cutoff) AS known_gravity_sg,
       (epoch_us(max(time_utc)) - epoch_us(max(time_utc) FILTER (fetched_at <= cutoff))) / 3.6e9
         AS hindsight_hours
FROM {{replay_cutoffs}}
LEFT JOIN pill_readings ON device_id = pill_device_id AND time_utc BETWEEN start_date AND cutoff
GROUP BY batch_id, cutoff
