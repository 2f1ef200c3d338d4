-- Today's chamber plus yesterday's fallback gap, against today's measured beer.
SELECT today.batch_id, count(*) AS cases,
       avg(abs(controller_temp_c + fallback_gap_c - pill_temp_c)) AS mean_error_c,
       max(abs(controller_temp_c + fallback_gap_c - pill_temp_c)) AS max_error_c
FROM {{daily_device_state}} today
JOIN {{fallback_gap}} yesterday
  ON yesterday.batch_id = today.batch_id AND yesterday.cutoff = today.cutoff - INTERVAL 24 HOUR
WHERE pill_at >= today.cutoff - INTERVAL 2 HOUR AND controller_at >= today.cutoff - INTERVAL 2 HOUR
  AND pill_temp_c IS NOT NULL AND controller_temp_c IS NOT NULL
  AND fallback_gap_points >= 3 AND fallback_gap_c IS NOT NULL
GROUP BY ALL
