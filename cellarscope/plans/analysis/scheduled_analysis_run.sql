-- Each active batch at the run time, seen after the new telemetry has been stored.
WITH pills AS (
  FROM (FROM pill_readings UNION ALL BY NAME FROM {{ingest_pill_telemetry}})
  WHERE time_utc <= {{as_of}}
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY time_utc DESC) = 1
), controllers AS (
  FROM (FROM temp_controller_readings UNION ALL BY NAME FROM {{ingest_controller_telemetry}})
  WHERE time_utc <= {{as_of}}
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY time_utc DESC) = 1
), replies AS (
  SELECT batch_id, detected_phase AS phase, next_phase
  FROM {{parse_model_replies}}
  JOIN model_replies USING (reply_id)
  WHERE caller = 'cron' AND analysis_time = {{as_of}}
  QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY reply_id DESC) = 1
)
SELECT batch_id, p.time_utc AS pill_at, p.gravity_sg::VARCHAR::DECIMAL(38, 3)::DOUBLE AS gravity_sg,
       p.temperature_c::VARCHAR::DECIMAL(38, 2)::DOUBLE AS temperature_c, c.time_utc AS controller_at,
       c.temperature_c::VARCHAR::DECIMAL(38, 2)::DOUBLE AS controller_temp_c,
       c.target_temperature_c::VARCHAR::DECIMAL(38, 2)::DOUBLE AS target_temperature_c,
       coalesce(phase, current_phase) AS detected_phase, next_phase,
       detected_phase IS DISTINCT FROM current_phase AS phase_changed
FROM batches
LEFT JOIN pills p ON p.device_id = pill_device_id
LEFT JOIN controllers c ON c.device_id = temp_controller_device_id
LEFT JOIN replies USING (batch_id)
WHERE status = 'active'
