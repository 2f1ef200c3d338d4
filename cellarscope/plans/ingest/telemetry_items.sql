-- Every telemetry item as a reading of its batch's device, numbered by arrival per instant.
WITH parsed AS (
  SELECT i.*, b.temp_controller_device_id,
         if(endpoint = 'pill_telemetry', 'pill', 'controller') AS sensor,
         if(endpoint = 'pill_telemetry', b.pill_device_id, b.temp_controller_device_id) AS device_id,
         if(regexp_full_match(item ->> 'createdOn',
                              '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)'),
            try_cast(item ->> 'createdOn' AS TIMESTAMPTZ), NULL) AS time_utc,
         list_transform(json_extract(item, ['temperature', 'gravity', 'gravityVelocity', 'battery',
                                            'rssi', 'targetTemperature']), lambda v:
           if(regexp_full_match(v, '-?\d.*|"-?\d+(\.\d+)?"'), (v ->> '$')::DOUBLE, NULL)) AS numbers
  FROM {{response_items}} i
  LEFT JOIN batches b USING (batch_id)
  WHERE endpoint IN ('pill_telemetry', 'controller_telemetry')
)
SELECT * EXCLUDE (item, numbers),
       numbers[1] AS temperature_c, numbers[2] / 1000 AS gravity_sg,
       numbers[3] AS gravity_velocity_sg_per_day, numbers[4] AS battery_percent,
       numbers[5] AS rssi_dbm, numbers[6] AS target_temperature_c,
       device_id IS NOT NULL AND time_utc IS NOT NULL AS usable,
       row_number() OVER (same ORDER BY fetched_at, response_id, place) AS arrival,
       count(*) OVER same AS arrivals
FROM parsed
WINDOW same AS (PARTITION BY sensor, device_id, time_utc)
