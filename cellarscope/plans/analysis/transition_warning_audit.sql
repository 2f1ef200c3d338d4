-- Each phase that a caller's verdicts on a batch report or warn of, with the warnings before it.
WITH kept AS (
  SELECT caller, batch_id, analysis_time, phase AS reported, if(says_approaching, next_phase, NULL) AS warned
  FROM {{reply_verdicts}}
  WHERE verdict IS NOT NULL AND caller IN ('cron', 'backtest') AND batch_id IN (SELECT batch_id FROM batches)
  QUALIFY row_number() OVER (PARTITION BY caller, batch_id, analysis_time ORDER BY reply_id DESC) = 1
), entries AS (
  SELECT caller, batch_id, phase, min(analysis_time) FILTER (reported = phase) AS entered_at,
         min(analysis_time) AS first_at
  FROM (SELECT DISTINCT caller, batch_id, unnest([reported, warned]) AS phase FROM kept)
  JOIN kept USING (caller, batch_id)
  WHERE phase IS NOT NULL
  GROUP BY ALL
)
SELECT e.caller, e.batch_id, phase, entered_at, count(analysis_time) AS warnings,
       min(analysis_time) AS warned_at, (epoch_us(entered_at) - epoch_us(warned_at)) / 3.6e9 AS lead_hours,
       CASE WHEN entered_at IS NULL THEN 'not_entered'
            WHEN entered_at = first_at THEN 'initial'
            WHEN warnings > 0 THEN 'warned'
            ELSE 'unwarned' END AS outcome
FROM entries e
LEFT JOIN kept k
  ON k.caller = e.caller AND k.batch_id = e.batch_id AND warned = phase
 AND analysis_time < coalesce(entered_at, 'infinity')
GROUP BY e.caller, e.batch_id, phase, entered_at, first_at
