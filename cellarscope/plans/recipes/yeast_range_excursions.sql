-- Runs of owned readings on one side of the yeast's working range.
WITH limits AS (
  FROM {{batch_recipe_context}}
  WHERE yeast_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY yeast_id) = 1
), sided AS (
  SELECT batch_id, yeast_id, time_utc,
         CASE WHEN temperature_c > max_temp_c THEN 'above'
              WHEN temperature_c < min_temp_c THEN 'below'
              ELSE 'inside' END AS side,
         if(side = 'above', temperature_c - max_temp_c, min_temp_c - temperature_c) AS beyond
  FROM {{owned_pill_readings}}
  JOIN limits USING (batch_id)
  WHERE temperature_c IS NOT NULL
), marked AS (
  SELECT *, (side = lag(side) OVER in_order
             AND time_utc <= lag(time_utc) OVER in_order + INTERVAL 2 HOUR) IS NOT TRUE AS begins
  FROM sided
  WINDOW in_order AS (PARTITION BY batch_id ORDER BY time_utc)
)
SELECT batch_id, min(time_utc) AS from_at, max(time_utc) AS to_at, yeast_id, side,
       count(*) AS readings, max(beyond) AS worst_c
FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY batch_id ORDER BY time_utc) AS run FROM marked)
WHERE side <> 'inside'
GROUP BY batch_id, yeast_id, side, run
