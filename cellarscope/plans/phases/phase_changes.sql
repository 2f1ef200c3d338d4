-- The log rows that differ from the one before, and in which direction.
WITH moves AS (
  SELECT log_id, batch_id, checked_at, coalesce(previous_phase, 'lag') AS from_phase, phase AS to_phase,
         ['lag', 'active_ferment', 'high_krausen', 'slowing_ferment', 'fg_stable', 'diacetyl_rest',
          'cold_crash'] AS phases,
         list_position(phases, to_phase) - list_position(phases, from_phase) AS steps
  FROM {{ordered_verdicts}}
)
SELECT * EXCLUDE (phases, steps),
       CASE WHEN steps IS NULL THEN 'unknown' WHEN steps = 1 THEN 'next' WHEN steps > 1 THEN 'skip'
            ELSE 'back' END AS direction
FROM moves
WHERE from_phase <> to_phase
