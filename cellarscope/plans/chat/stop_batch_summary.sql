-- Each active batch from its start through its pill's first stop command.
WITH stops AS (
  FROM {{slash_requests}}
  WHERE command = 'ferment_stop'
  QUALIFY row_number() OVER (PARTITION BY pill_device_id ORDER BY message_id::HUGEINT) = 1
), stopped AS (
  SELECT b.*, message_id, received_at AS stopped_at
  FROM batches b
  JOIN stops USING (pill_device_id)
  WHERE status = 'active'
), phases AS (
  SELECT batch_id, checked_at, log_id, detected_phase
  FROM stopped
  JOIN phase_log USING (batch_id)
  WHERE detected_phase IS NOT NULL AND checked_at BETWEEN start_date AND stopped_at
  QUALIFY detected_phase IS DISTINCT FROM
          lag(detected_phase) OVER (PARTITION BY batch_id ORDER BY checked_at, log_id)
)
SELECT batch_id, message_id, stopped_at, og, fg, (og - fg) * 131.25 AS abv_percent,
       (epoch_us(stopped_at) - epoch_us(start_date)) / 8.64e10 AS days,
       (SELECT count(*) FROM control_log
        WHERE device_id = temp_controller_device_id AND action = 'set_target_temperature'
          AND changed_at BETWEEN start_date AND stopped_at) AS target_changes,
       coalesce((SELECT string_agg(detected_phase, '>' ORDER BY checked_at, log_id) FROM phases p
                 WHERE p.batch_id = s.batch_id), '') AS timeline
FROM stopped s,
     LATERAL (SELECT arg_min(gravity_sg, time_utc) AS og, arg_max(gravity_sg, time_utc) AS fg
              FROM pill_readings
              WHERE device_id = pill_device_id AND time_utc BETWEEN start_date AND stopped_at)
