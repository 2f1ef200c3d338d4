-- The gap over the steady readings of the pill's last 48 hours, at the current target level.
WITH state AS {{daily_device_state}},
points AS (
  SELECT batch_id, cutoff, temp_controller_device_id, target_c, time_utc, temperature_c,
         temperature_c - lag(temperature_c) OVER (PARTITION BY batch_id, cutoff ORDER BY time_utc) AS moved
  FROM state
  JOIN pill_readings
    ON device_id = pill_device_id AND time_utc <= cutoff
   AND epoch_us(time_utc) >= epoch_us(pill_at) - 48 * 3600000000
), matched AS (
  SELECT p.*,
         if(later.time_utc <= cutoff
              AND (earlier.id IS NULL OR epoch_us(later.time_utc) - epoch_us(p.time_utc)
                                       < epoch_us(p.time_utc) - epoch_us(earlier.time_utc)),
            later, earlier) AS nearest
  FROM points p
  ASOF LEFT JOIN temp_controller_readings earlier
    ON earlier.device_id = p.temp_controller_device_id AND p.time_utc >= earlier.time_utc
  ASOF LEFT JOIN temp_controller_readings later
    ON later.device_id = p.temp_controller_device_id AND p.time_utc < later.time_utc
), kept AS (
  SELECT batch_id, cutoff, time_utc, temperature_c - nearest.temperature_c AS gap
  FROM matched
  WHERE abs(moved) < 0.15
    AND round(nearest.target_temperature_c::VARCHAR::DECIMAL(38, 20), 1)
      = round(target_c::VARCHAR::DECIMAL(38, 20), 1)
)
SELECT batch_id, cutoff, count(time_utc) AS fallback_gap_points, avg(gap) AS fallback_gap_c,
       stddev_samp(gap) AS fallback_gap_sd
FROM state
LEFT JOIN kept USING (batch_id, cutoff)
GROUP BY ALL
