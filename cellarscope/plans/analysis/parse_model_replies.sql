-- The verdict of each reply: from its JSON, from a phase in its text, or the batch's stored phase.
SELECT reply_id,
       CASE WHEN verdict IS NOT NULL THEN 'json'
            WHEN regexp_matches(text, '"phase"\s*:\s*"[^"]*"') THEN 'pattern'
            ELSE 'previous' END AS parse_path,
       CASE parse_path WHEN 'json' THEN phase
                       WHEN 'pattern' THEN regexp_extract(text, '"phase"\s*:\s*"([^"]*)"', 1)
                       ELSE current_phase END AS detected_phase,
       reasoning, next_phase, says_approaching AND next_phase IS NOT NULL AS approaching,
       coalesce(json_extract(verdict, '$.batch_ready_to_package')::VARCHAR = 'true'
                AND phase = 'cold_crash', false) AS ready_to_package
FROM {{reply_verdicts}}
LEFT JOIN batches USING (batch_id)
