-- The complete rows of the phase log, each with its place and neighbours in its batch.
SELECT log_id, batch_id, checked_at, detected_phase AS phase, row_number() OVER in_order AS place,
       lag(detected_phase) OVER in_order AS previous_phase, lead(checked_at) OVER in_order AS next_at
FROM phase_log
WHERE batch_id IS NOT NULL AND checked_at IS NOT NULL AND detected_phase IS NOT NULL
WINDOW in_order AS (PARTITION BY batch_id ORDER BY checked_at, log_id)
