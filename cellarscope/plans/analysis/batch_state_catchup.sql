-- Where the walk through each batch's verdicts ends.
SELECT batch_id, arg_max_null(phase, step) AS current_phase,
       coalesce(max(analysis_time) FILTER (changed), b.last_alert_at) AS last_alert_at,
       arg_max_null(announced, step) AS prep_alerted_for_phase,
       coalesce(max(analysis_time) FILTER (announces), b.last_prep_alert_at) AS last_prep_alert_at,
       count(*) FILTER (changed) AS phase_changes, count(*) FILTER (announces) AS prep_alerts
FROM {{verdict_walk}}
JOIN batches b USING (batch_id)
GROUP BY batch_id, b.last_alert_at, b.last_prep_alert_at
