-- The replies of each caller and local day, counted by what is wrong with them.
SELECT caller, timezone('Etc/GMT-7', analysis_time)::DATE AS local_day, count(*) AS replies,
       count(*) FILTER (parse_path = 'json') AS whole,
       count(*) FILTER (parse_path = 'pattern') AS salvaged,
       count(*) FILTER (parse_path = 'previous') AS unreadable,
       count(*) FILTER (stop_reason = 'max_tokens') AS cut_off,
       count(*) FILTER (parse_path <> 'previous' AND place IS NULL) AS unknown_phase,
       count(*) FILTER (json_extract(verdict, '$.next_phase') = json_extract(verdict, '$.phase'))
         AS repeats_phase,
       count(*) FILTER (json_extract(verdict, '$.batch_ready_to_package')::VARCHAR = 'true'
                        AND NOT ready_to_package) AS ready_too_early
FROM {{reply_verdicts}}
JOIN {{parse_model_replies}} USING (reply_id)
LEFT JOIN {{phase_order}} known ON known.phase = detected_phase
GROUP BY ALL
