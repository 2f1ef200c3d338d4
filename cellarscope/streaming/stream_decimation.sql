-- Walk each pill's readings from one kept point to the next, then add its latest.
WITH RECURSIVE points AS (
  SELECT device_id, time_utc, gravity_sg, temperature_c
  FROM pill_readings
  WHERE device_id IS NOT NULL AND gravity_sg IS NOT NULL AND temperature_c IS NOT NULL
), kept AS (
  SELECT arg_min(p, time_utc) AS point FROM points p GROUP BY device_id
  UNION ALL
  SELECT arg_min(p, p.time_utc)
  FROM kept
  JOIN points p ON p.device_id = point.device_id AND p.time_utc > point.time_utc
  WHERE abs(p.gravity_sg - point.gravity_sg) >= 0.001 OR abs(p.temperature_c - point.temperature_c) >= 0.2
     OR epoch_us(p.time_utc) - epoch_us(point.time_utc) >= 3 * 3600000000
  GROUP BY p.device_id
)
SELECT point.*
FROM (FROM kept UNION SELECT arg_max(p, time_utc) FROM points p GROUP BY device_id)
