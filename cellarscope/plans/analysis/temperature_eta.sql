-- The time to each reply's goal at the rate of the six hours before it.
WITH recent AS (
  SELECT reply_id, goal_c, analysis_time, arg_max(temperature_c, time_utc) AS current_c,
         (epoch_us(max(time_utc)) - epoch_us(min(time_utc))) / 3.6e9 AS hours,
         if(hours >= 1, (current_c - arg_min(temperature_c, time_utc)) / hours, NULL) AS rate
  FROM {{reply_verdicts}}
  JOIN batches USING (batch_id)
  LEFT JOIN pill_readings
    ON device_id = pill_device_id AND temperature_c IS NOT NULL
   AND time_utc >= analysis_time - INTERVAL 6 HOUR AND time_utc <= analysis_time
  WHERE goal_c IS NOT NULL
  GROUP BY reply_id, goal_c, analysis_time
)
SELECT reply_id, goal_c, current_c, rate AS rate_c_per_hour,
       coalesce(rate >= 0.05 AND goal_c > current_c OR rate <= -0.05 AND goal_c < current_c, false)
         AS has_trend,
       if(has_trend, (goal_c - current_c) / rate, NULL) AS eta_hours,
       make_timestamptz(epoch_us(analysis_time) + (eta_hours * 3.6e9)::BIGINT) AS eta_at
FROM recent
