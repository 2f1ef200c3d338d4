-- The readings that are followed by more than six hours of nothing.
SELECT sensor, device_id, time_utc AS last_at, time_utc + INTERVAL 6 HOUR AS alert_at,
       lead(time_utc) OVER (PARTITION BY sensor, device_id ORDER BY time_utc) AS resumed_at
FROM {{device_readings}}
WHERE time_utc <= {{as_of}}
QUALIFY coalesce(resumed_at, {{as_of}}) > alert_at
