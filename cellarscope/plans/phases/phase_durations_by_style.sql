-- The time that each batch spent in each phase, described per beer style.
WITH totals AS (
  SELECT batch_id, phase, sum((epoch_us(next_at) - epoch_us(checked_at)) / 3.6e9) AS hours
  FROM {{ordered_verdicts}}
  WHERE next_at IS NOT NULL
  GROUP BY ALL
)
SELECT coalesce(nullif(lower(trim(style_name, ' ')), ''), 'unknown') AS style, phase,
       count(*) AS batch_count, avg(hours) AS mean_hours, median(hours) AS median_hours,
       max(hours) AS max_hours
FROM totals
JOIN batches USING (batch_id)
LEFT JOIN recipes USING (recipe_id)
GROUP BY ALL
