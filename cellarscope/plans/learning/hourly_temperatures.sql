-- The hours in which both a batch's beer and its chamber have a temperature.
WITH beer AS (
  SELECT batch_id, temp_controller_device_id, epoch_us(time_utc) // 3600000000 AS hour,
         avg(temperature_c) AS pill_temp_c
  FROM {{owned_pill_readings}}
  GROUP BY ALL
), chamber AS (
  SELECT device_id AS temp_controller_device_id, epoch_us(time_utc) // 3600000000 AS hour,
         avg(temperature_c) AS controller_temp_c
  FROM temp_controller_readings
  GROUP BY ALL
)
SELECT batch_id, make_timestamptz(hour * 3600000000) AS hour_start, batch_id % 5 = 0 AS is_test,
       pill_temp_c, controller_temp_c
FROM beer
JOIN chamber USING (temp_controller_device_id, hour)
WHERE pill_temp_c IS NOT NULL AND controller_temp_c IS NOT NULL
