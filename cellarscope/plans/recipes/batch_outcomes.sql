-- The first and last owned gravity of each finished batch, graded by attenuation.
WITH measured AS (
  SELECT batch_id, arg_min(gravity_sg, time_utc) AS og, arg_max(gravity_sg, time_utc) AS fg,
         min(time_utc) AS first_at, max(time_utc) AS last_at
  FROM {{owned_pill_readings}}
  WHERE gravity_sg IS NOT NULL
  GROUP BY ALL
)
SELECT batch_id, m.og, m.fg, coalesce(target_fg, r.fg) AS planned_fg,
       (epoch_us(last_at) - epoch_us(start_date)) / 8.64e10 AS days,
       if(m.og > 1, 100 * (m.og - m.fg) / (m.og - 1), NULL) AS attenuation_percent,
       (m.og - m.fg) * 131.25 AS abv_percent,
       CASE WHEN attenuation_percent IS NULL OR first_at > start_date + INTERVAL 24 HOUR THEN 'unknown'
            WHEN attenuation_percent < 60 THEN 'stuck'
            WHEN attenuation_percent < 65 THEN 'low'
            WHEN attenuation_percent <= 80 THEN 'normal'
            ELSE 'high' END AS outcome
FROM batches
LEFT JOIN measured m USING (batch_id)
LEFT JOIN recipes r USING (recipe_id)
WHERE status = 'done'
