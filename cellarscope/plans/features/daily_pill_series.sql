-- Each pill's readings as one list per local day.
SELECT device_id, timezone('Etc/GMT-7', time_utc)::DATE AS local_day, count(*) AS points,
       list({'t': time_utc, 'sg': gravity_sg, 'temp': temperature_c} ORDER BY time_utc) AS series
FROM pill_readings
WHERE device_id IS NOT NULL
GROUP BY ALL
