-- The latest readings and logged phase of the asked-for batch when each status command arrived.
SELECT message_id, batch_id, p.time_utc AS pill_at, p.gravity_sg, p.temperature_c AS pill_temp_c,
       c.time_utc AS controller_at, c.temperature_c AS controller_temp_c,
       c.target_temperature_c AS target_c,
       (SELECT arg_max(detected_phase, (checked_at, log_id)) FROM phase_log l
        WHERE l.batch_id = r.batch_id AND checked_at <= received_at) AS phase,
       if(batch_id IS NULL, NULL, coalesce(p.time_utc < received_at - INTERVAL 2 HOUR, false))
         AS pill_is_stale
FROM {{slash_requests}} r
ASOF LEFT JOIN pill_readings p
  ON p.device_id = if(batch_id IS NULL, NULL, pill_device_id) AND received_at >= p.time_utc
ASOF LEFT JOIN temp_controller_readings c ON c.device_id = controller_id AND received_at >= c.time_utc
WHERE command = 'ferment_status'
