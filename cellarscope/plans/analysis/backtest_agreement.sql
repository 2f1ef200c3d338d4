-- The replayed days, counted by the model's phase and the rules' phase.
SELECT detected_phase AS model_phase, rules.phase AS rule_phase, count(*) AS days,
       any_value(by_model.place - by_rules.place) AS steps_ahead,
       count(*) / sum(count(*)) OVER (PARTITION BY detected_phase) AS share
FROM {{backtest_report}}
JOIN {{phase_rules}} rules USING (batch_id, cutoff)
JOIN {{phase_order}} by_model ON by_model.phase = detected_phase
LEFT JOIN {{phase_order}} by_rules ON by_rules.phase = rules.phase
GROUP BY detected_phase, rules.phase
