-- The closing cold crash of each batch, and its first check after the required time.
WITH cold AS (
  SELECT batch_id, from_at AS cold_since, hours AS cold_hours,
         if(style_name ILIKE '%lager%', 48, 24) AS required_hours
  FROM {{phase_intervals}}
  JOIN batches USING (batch_id)
  LEFT JOIN recipes USING (recipe_id)
  WHERE phase = 'cold_crash' AND to_at IS NULL
)
SELECT *, ready_at IS NOT NULL AS ready
FROM cold c,
     LATERAL (SELECT min(checked_at) AS ready_at FROM phase_log l
              WHERE l.batch_id = c.batch_id AND detected_phase = 'cold_crash'
                AND checked_at >= cold_since + to_hours(required_hours))
