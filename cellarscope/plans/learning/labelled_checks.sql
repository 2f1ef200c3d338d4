-- The verdicts that the phase classifier learns from or is tested on.
SELECT log_id, batch_id, batch_id % 5 = 0 AS is_test, detected_phase AS label
FROM phase_log
SEMI JOIN batches USING (batch_id)
WHERE checked_at IS NOT NULL
  AND detected_phase IN ('lag', 'active_ferment', 'high_krausen', 'slowing_ferment', 'fg_stable',
                         'diacetyl_rest', 'cold_crash')
