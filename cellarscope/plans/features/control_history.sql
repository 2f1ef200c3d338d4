-- The target orders from each batch's start through each cutoff.
SELECT batch_id, cutoff, count(log_id) AS changes,
       coalesce(list(struct_pack(changed_at, old_value, new_value, changed_by, remark)
                     ORDER BY changed_at, log_id) FILTER (log_id IS NOT NULL), []) AS history
FROM {{replay_cutoffs}}
LEFT JOIN control_log
  ON device_id = temp_controller_device_id AND action = 'set_target_temperature'
 AND changed_at BETWEEN start_date AND cutoff
GROUP BY ALL
