-- The recommended targets of scheduled replies, as a button id and a message.
SELECT reply_id, batch_id, recommended_target_c, eta_at,
       concat_ws('|', 'settemp', batch_id, recommended_target_c::DECIMAL(38, 1), next_phase) AS custom_id,
       concat('For ', next_phase, ', set the chamber to ', recommended_target_c::DECIMAL(38, 1),
              ' °C to bring the beer to ', goal_c::VARCHAR::DECIMAL(38, 1), ' °C.', chr(10),
              coalesce(strftime(timezone('Etc/GMT-7', eta_at),
                                'At its present pace the beer gets there at %d/%m %H:%M.'),
                       'No clear trend towards that shows yet.')) AS content
FROM {{target_recommendations}}
JOIN {{temperature_eta}} USING (reply_id)
SEMI JOIN (FROM model_replies WHERE caller = 'cron') USING (reply_id)
WHERE outcome = 'recommended'
