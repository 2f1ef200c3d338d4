-- The runs in the 24 hours before each dry hop day of each batch.
WITH additions AS (
  SELECT recipe_id, hop_day, count(*) AS additions,
         coalesce(string_agg(hop_name, ', ' ORDER BY hop_name), '') AS hop_names, sum(amount_g) AS total_g
  FROM {{dry_hop_plan}}
  WHERE hop_day IS NOT NULL
  GROUP BY ALL
), planned AS (
  SELECT *, epoch_us(start_date) + round(hop_day * 8.64e10) AS due
  FROM {{batch_runs}}
  JOIN additions USING (recipe_id)
)
SELECT batch_id, hop_day, run_at, make_timestamptz(due::BIGINT) AS due_at, additions, hop_names, total_g
FROM planned
WHERE epoch_us(run_at) BETWEEN due - 8.64e10 AND due
