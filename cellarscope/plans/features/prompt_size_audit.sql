-- The rendered size of each pill curve before and after thinning.
WITH sized AS (
  SELECT batch_id, k.reason IS NOT NULL AS is_kept,
         length('dd/MM HH:mm ' || p.gravity_sg::VARCHAR::DECIMAL(38, 4) || ' '
                || p.temperature_c::VARCHAR::DECIMAL(38, 2) || chr(10)) AS chars
  FROM {{owned_pill_readings}} p
  LEFT JOIN {{decimate_pill_series}} k USING (batch_id, time_utc)
  WHERE p.gravity_sg IS NOT NULL AND p.temperature_c IS NOT NULL
)
SELECT batch_id, count(*) AS all_points, sum(chars)::BIGINT AS all_chars,
       count(*) FILTER (is_kept) AS kept_points, (sum(chars) FILTER (is_kept))::BIGINT AS kept_chars,
       100 * (all_chars - kept_chars) / all_chars AS saved_percent
FROM sized
GROUP BY batch_id
