-- The wanted beer temperature less the stable gap at the time of the reply.
WITH wishes AS (
  SELECT *, greatest(
           coalesce((SELECT max(changed_at) FROM control_log
                     WHERE device_id = temp_controller_device_id
                       AND action = 'set_target_temperature' AND changed_at <= analysis_time),
                    start_date) + INTERVAL 2 HOUR,
           analysis_time - INTERVAL 12 HOUR) AS window_start
  FROM {{reply_verdicts}}
  JOIN batches USING (batch_id)
  WHERE says_approaching AND goal_c IS NOT NULL AND next_phase IN ('diacetyl_rest', 'cold_crash')
), gaps AS (
  SELECT reply_id, avg(p.temperature_c - c.temperature_c) AS stable_gap_c,
         floor(10 * (goal_c - stable_gap_c) + 0.5) / 10 AS candidate
  FROM wishes
  JOIN pill_readings p
    ON p.device_id = pill_device_id AND p.time_utc BETWEEN window_start AND analysis_time
  JOIN temp_controller_readings c
    ON c.device_id = temp_controller_device_id
   AND abs(epoch_us(c.time_utc) - epoch_us(p.time_utc)) <= 600000000
  GROUP BY reply_id, goal_c
)
SELECT reply_id, batch_id, next_phase, goal_c AS recommended_pill_temp_c, stable_gap_c,
       target_temperature_c AS current_target_c,
       CASE WHEN stable_gap_c IS NULL THEN 'no_gap'
            WHEN abs(candidate - current_target_c) < 2.5 THEN 'too_close'
            ELSE 'recommended' END AS outcome,
       if(outcome = 'recommended', candidate, NULL) AS recommended_target_c
FROM wishes
LEFT JOIN gaps USING (reply_id)
ASOF LEFT JOIN temp_controller_readings
  ON device_id = temp_controller_device_id AND analysis_time >= time_utc
