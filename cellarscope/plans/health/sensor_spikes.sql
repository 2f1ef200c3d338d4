-- Values that stand out from both their close neighbours in the same direction.
SELECT device_id, time_utc, measure, value AS spike_value,
       lag(value) OVER in_order AS previous_value, lead(value) OVER in_order AS next_value
FROM pill_readings,
     (VALUES ('gravity', gravity_sg, 0.005), ('temperature', temperature_c, 2)) m(measure, value, threshold)
WHERE device_id IS NOT NULL AND value IS NOT NULL
WINDOW in_order AS (PARTITION BY device_id, measure ORDER BY time_utc)
QUALIFY lag(time_utc) OVER in_order >= time_utc - INTERVAL 3 HOUR
    AND lead(time_utc) OVER in_order <= time_utc + INTERVAL 3 HOUR
    AND (value - previous_value >= threshold AND value - next_value >= threshold
         OR previous_value - value >= threshold AND next_value - value >= threshold)
