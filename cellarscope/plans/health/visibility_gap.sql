-- A device's newest reading before and after each run that stored some of its readings.
WITH runs AS (
  SELECT sensor, device_id, fetched_at, list(time_utc) AS times,
         max(max(time_utc)) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before,
         max(max(time_utc)) OVER in_order AS newest_after
  FROM {{device_readings}}
  WHERE fetched_at IS NOT NULL
  GROUP BY sensor, device_id, fetched_at
  WINDOW in_order AS (PARTITION BY sensor, device_id ORDER BY fetched_at)
)
SELECT sensor, device_id, fetched_at, len(times) AS stored_rows, newest_before, newest_after,
       (epoch_us(newest_after) - epoch_us(newest_before)) / 3.6e9 AS gap_hours,
       len(list_filter(times, lambda t: t < newest_before)) AS late_rows
FROM runs
