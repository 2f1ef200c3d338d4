-- Rest and crash verdicts beside the beer's temperature then and when it first was stable.
WITH checks AS (
  SELECT v.*, (SELECT arg_max(temperature_c, time_utc) FROM pill_readings
               WHERE device_id = pill_device_id
                 AND time_utc >= checked_at - INTERVAL 2 HOUR AND time_utc <= checked_at) AS beer
  FROM {{ordered_verdicts}} v
  JOIN batches USING (batch_id)
), first_stable AS (
  FROM checks
  WHERE phase = 'fg_stable'
  QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY place) = 1
)
SELECT c.log_id, c.batch_id, c.phase AS detected_phase, c.beer AS pill_temp_c, s.beer AS baseline_c,
       CASE WHEN s.log_id IS NULL THEN 'not_stable_before'
            WHEN c.beer IS NULL THEN 'no_fresh_reading'
            WHEN c.phase = 'cold_crash' AND c.beer BETWEEN 0 AND 4 THEN 'confirmed'
            WHEN c.phase = 'diacetyl_rest'
                 AND (c.beer BETWEEN 16 AND 18 OR c.beer - s.beer BETWEEN 2 AND 4) THEN 'confirmed'
            ELSE 'temperature_not_reached' END AS finding
FROM checks c
LEFT JOIN first_stable s ON s.batch_id = c.batch_id AND s.place < c.place
WHERE c.phase IN ('diacetyl_rest', 'cold_crash')
