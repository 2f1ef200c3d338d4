-- Every run from each device's first reading through its last.
WITH slotted AS {{readings_by_run}},
hours AS (
  SELECT sensor, device_id,
         unnest(generate_series(epoch_us(min(run_at)), epoch_us(max(run_at)), 3600000000)) AS micros
  FROM slotted
  GROUP BY sensor, device_id
)
SELECT sensor, device_id, run_at, count(id) AS readings, max(time_utc) AS newest_at
FROM (SELECT *, make_timestamptz(micros) AS run_at FROM hours
      WHERE micros // 3600000000 % 24 IN (1, 5, 9, 13))
LEFT JOIN slotted USING (sensor, device_id, run_at)
GROUP BY ALL
