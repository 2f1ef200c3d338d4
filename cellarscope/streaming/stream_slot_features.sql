-- Each pill's statistics per scheduled run.
SELECT device_id, run_at, count(*) AS readings, avg(temperature_c) AS mean_temp_c,
       min(temperature_c) AS min_temp_c, max(temperature_c) AS max_temp_c,
       arg_min(gravity_sg, time_utc) AS first_gravity_sg, arg_max(gravity_sg, time_utc) AS last_gravity_sg
FROM {{readings_by_run}}
WHERE sensor = 'pill'
GROUP BY ALL
