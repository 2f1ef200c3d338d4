-- Each set-temperature command with the target that its controller had at the time.
WITH decided AS (
  SELECT *, CASE WHEN pill IS NULL OR regexp_full_match(target, '-?\d+(\.\d+)?') IS NOT TRUE THEN 'invalid'
                 WHEN batch_id IS NULL THEN 'no_batch'
                 WHEN controller_id IS NULL THEN 'no_controller'
                 ELSE 'logged' END AS outcome
  FROM {{slash_requests}}
  WHERE command = 'ferment_set_temp'
), logged AS (
  SELECT message_id, target_temperature_c AS old_target_c, try_cast(target AS DOUBLE) AS new_target_c,
         author AS changed_by, received_at AS changed_at,
         replace(nullif(remark, 'null'), ',', '，') AS remark
  FROM decided
  ASOF LEFT JOIN temp_controller_readings ON device_id = controller_id AND received_at >= time_utc
  WHERE outcome = 'logged'
)
SELECT message_id, outcome, batch_id, controller_id AS device_id, logged.* EXCLUDE (message_id)
FROM decided
LEFT JOIN logged USING (message_id)
