-- The test message of each replayed day.
WITH replies AS (
  SELECT batch_id, analysis_time AS cutoff, if(parse_path = 'previous', NULL, detected_phase) AS phase,
         next_phase, reasoning, ready_to_package
  FROM {{parse_model_replies}}
  JOIN model_replies USING (reply_id)
  WHERE caller = 'backtest'
  QUALIFY row_number() OVER (PARTITION BY batch_id, analysis_time ORDER BY reply_id DESC) = 1
), days AS (
  SELECT *, coalesce(phase, 'unknown') AS detected_phase,
         coalesce(pill_stale_hours > 2, false) AS pill_is_stale,
         concat_ws(chr(10),
           '[TEST] Replay of ' || coalesce(nullif(beer_name, ''), '-')
             || strftime(timezone('Etc/GMT-7', cutoff), ' up to %d/%m/%Y'),
           concat('phase: ', detected_phase, ', next: ' || next_phase),
           if(ready_to_package, 'The cold crash is complete: ready to package.', NULL),
           if(pill_is_stale, 'Warning: stale pill, silent for '
                             || pill_stale_hours::VARCHAR::DECIMAL(38, 1) || ' h', NULL),
           format('gravity: {} SG, beer: {} °C, chamber: {} °C (target {} °C)',
                  coalesce(gravity_sg::VARCHAR::DECIMAL(38, 3)::VARCHAR, '-'),
                  coalesce(pill_temp_c::VARCHAR::DECIMAL(38, 2)::VARCHAR, '-'),
                  coalesce(controller_temp_c::VARCHAR::DECIMAL(38, 2)::VARCHAR, '-'),
                  coalesce(target_c::VARCHAR::DECIMAL(38, 2)::VARCHAR, '-')),
           coalesce(nullif(reasoning, ''), '-')) AS message
  FROM {{daily_device_state}}
  LEFT JOIN replies USING (batch_id, cutoff)
)
SELECT batch_id, cutoff, detected_phase, next_phase, gravity_sg, pill_temp_c, controller_temp_c, target_c,
       pill_is_stale, if(length(message) > 1900, left(message, 1900) || '…', message) AS content
FROM days
