-- Each batch's state after every one of its scheduled verdicts, taken one at a time.
WITH RECURSIVE verdicts AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY analysis_time) AS step
  FROM (SELECT batch_id, analysis_time, phase, if(says_approaching, next_phase, NULL) AS proposal
        FROM {{reply_verdicts}}
        WHERE caller = 'cron' AND verdict IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY batch_id, analysis_time ORDER BY reply_id DESC) = 1)
), walk AS (
  SELECT batch_id, 0::BIGINT AS step, NULL::TIMESTAMPTZ AS analysis_time, NULL::VARCHAR AS phase_before,
         current_phase AS phase, false AS changed, false AS announces, prep_alerted_for_phase AS announced
  FROM batches
  UNION ALL
  SELECT v.batch_id, v.step, v.analysis_time, w.phase, v.phase,
         v.phase IS DISTINCT FROM w.phase AS is_change,
         v.proposal IS NOT NULL AND v.proposal IS DISTINCT FROM if(is_change, NULL, w.announced),
         coalesce(v.proposal, if(is_change, NULL, w.announced))
  FROM walk w
  JOIN verdicts v ON v.batch_id = w.batch_id AND v.step = w.step + 1
)
SELECT * FROM walk
