-- Attenuation and alcohol from the first and latest gravity since the start.
WITH ends AS (
  SELECT batch_id, cutoff, arg_min(gravity_sg, time_utc) AS og,
         arg_max(gravity_sg, time_utc) AS gravity_sg,
         coalesce(bool_or(time_utc <= start_date + INTERVAL 24 HOUR), false) AS og_reliable
  FROM {{replay_cutoffs}}
  LEFT JOIN pill_readings
    ON device_id = pill_device_id AND gravity_sg IS NOT NULL AND time_utc BETWEEN start_date AND cutoff
  GROUP BY ALL
)
SELECT batch_id, cutoff, og, gravity_sg,
       if(og > 1, 100 * (og - gravity_sg) / (og - 1), NULL) AS attenuation_percent,
       (og - gravity_sg) * 131.25 AS abv_percent, og_reliable
FROM ends
