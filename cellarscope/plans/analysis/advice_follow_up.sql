-- Each recommended target with the first order, and the first reading at its goal, in its period.
WITH advice AS (
  SELECT reply_id, t.batch_id, caller, recommended_target_c, goal_c, current_c, eta_hours, analysis_time,
         pill_device_id, temp_controller_device_id,
         coalesce((SELECT min(later.start_date) FROM batches later
                   WHERE later.pill_device_id = b.pill_device_id AND later.start_date > b.start_date),
                  'infinity') AS period_end
  FROM {{target_recommendations}} t
  JOIN {{temperature_eta}} USING (reply_id)
  JOIN model_replies USING (reply_id)
  JOIN batches b ON b.batch_id = t.batch_id
  WHERE outcome = 'recommended'
), orders AS (
  SELECT reply_id, changed_at AS ordered_at, try_cast(new_value AS DOUBLE) AS ordered_c
  FROM advice
  JOIN control_log
    ON device_id = temp_controller_device_id AND changed_at > analysis_time AND changed_at < period_end
  WHERE action = 'set_target_temperature' AND regexp_full_match(new_value, '-?\d+(\.\d+)?')
  QUALIFY row_number() OVER (PARTITION BY reply_id ORDER BY changed_at, log_id) = 1
), arrivals AS (
  SELECT reply_id, min(epoch_us(time_utc) - epoch_us(analysis_time)) / 3.6e9 AS hours
  FROM advice
  JOIN pill_readings ON device_id = pill_device_id AND time_utc > analysis_time AND time_utc < period_end
  WHERE current_c < goal_c AND temperature_c >= goal_c OR current_c > goal_c AND temperature_c <= goal_c
  GROUP BY reply_id
)
SELECT reply_id, batch_id, caller, recommended_target_c, goal_c, current_c, eta_hours, ordered_at, ordered_c,
       if(current_c = goal_c, 0, hours) AS reached_hours
FROM advice
LEFT JOIN orders USING (reply_id)
LEFT JOIN arrivals USING (reply_id)
