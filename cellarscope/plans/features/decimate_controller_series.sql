-- Walk each batch's controller curve from one kept point to the next, then add the closing six hours.
WITH RECURSIVE points AS (
  SELECT batch_id, time_utc, temperature_c, target_temperature_c, epoch_us(time_utc) AS micros,
         micros = min(micros) OVER batch AS is_first,
         micros >= max(micros) OVER batch - 6 * 3600000000 AS in_tail
  FROM {{owned_controller_readings}}
  WHERE temperature_c IS NOT NULL AND target_temperature_c IS NOT NULL
  WINDOW batch AS (PARTITION BY batch_id)
), kept AS (
  SELECT batch_id, p AS point, 'first' AS reason FROM points p WHERE is_first
  UNION ALL
  SELECT batch_id, arg_min(p, p.micros), arg_min(cause, p.micros)
  FROM (SELECT batch_id, p,
               CASE WHEN p.target_temperature_c <> point.target_temperature_c THEN 'target'
                    WHEN abs(p.temperature_c - point.temperature_c) >= 0.2 THEN 'temperature'
                    WHEN p.micros - point.micros >= 3 * 3600000000 THEN 'heartbeat' END AS cause
        FROM kept
        JOIN points p USING (batch_id)
        WHERE p.micros > point.micros AND NOT p.in_tail)
  WHERE cause IS NOT NULL
  GROUP BY batch_id
)
SELECT batch_id, point.time_utc, point.temperature_c, point.target_temperature_c, reason FROM kept
UNION ALL
SELECT batch_id, time_utc, temperature_c, target_temperature_c, 'tail'
FROM points
WHERE in_tail AND NOT is_first
