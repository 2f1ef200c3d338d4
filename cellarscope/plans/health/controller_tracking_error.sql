-- Clip each controller's errors at three deviations until nothing more goes, ten times at most.
WITH RECURSIVE clipping AS (
  SELECT device_id, count(*) AS points, list(temperature_c - target_temperature_c) AS errors, 0 AS rounds
  FROM temp_controller_readings
  WHERE device_id IS NOT NULL AND temperature_c IS NOT NULL AND target_temperature_c IS NOT NULL
  GROUP BY device_id
  UNION ALL
  SELECT device_id, points,
         list_filter(errors, lambda e: abs(e - mean) <= 3 * deviation + 0.000001) AS remaining, rounds + 1
  FROM (SELECT *, list_avg(errors) AS mean, list_stddev_samp(errors) AS deviation FROM clipping)
  WHERE rounds < 10 AND len(errors) >= 2 AND len(remaining) < len(errors)
)
SELECT device_id, points, len(errors) AS kept_points, list_avg(errors) AS bias_c,
       list_stddev_samp(errors) AS spread_c, rounds
FROM clipping
QUALIFY rounds = max(rounds) OVER (PARTITION BY device_id)
