-- The alerts raised on the walk through each batch's verdicts.
WITH steps AS {{verdict_walk}}
SELECT batch_id, analysis_time, 'phase_change' AS kind, phase_before AS from_phase, phase AS to_phase
FROM steps
WHERE changed
UNION ALL
SELECT batch_id, analysis_time, 'prepare', phase, announced FROM steps WHERE announces
