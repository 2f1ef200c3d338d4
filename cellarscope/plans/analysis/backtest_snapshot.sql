-- Everything that the analysis would be given at each replayed day.
SELECT batch_id, cutoff, yeast_id, strftime(timezone('Etc/GMT-7', cutoff), '%d/%m/%Y') AS day_label,
       controller_name, recipe_name,
       (SELECT count(*) FROM pill_readings
        WHERE device_id = pill_device_id AND time_utc <= s.cutoff) AS pill_points,
       (SELECT count(*) FROM temp_controller_readings
        WHERE device_id = temp_controller_device_id AND time_utc <= s.cutoff) AS controller_points,
       (SELECT count(*) FROM control_log
        WHERE device_id = temp_controller_device_id AND action = 'set_target_temperature'
          AND changed_at BETWEEN start_date AND s.cutoff) AS control_points,
       pill_at AS pill_last_at, pill_stale_hours,
       (SELECT arg_max(battery_percent, time_utc) FROM pill_readings
        WHERE device_id = pill_device_id AND time_utc <= s.cutoff) AS pill_battery_percent,
       stable_gap_c, stable_gap_points, fallback_gap_c, fallback_gap_points, fallback_gap_sd
FROM {{daily_device_state}} s
JOIN {{stable_gap}} USING (batch_id, cutoff)
JOIN {{fallback_gap}} USING (batch_id, cutoff)
JOIN {{batch_recipe_context}} USING (batch_id)
