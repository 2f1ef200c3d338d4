-- One line per owned controller reading, naming the target where it changes.
WITH rendered AS (
  SELECT batch_id, time_utc,
         strftime(timezone('Etc/GMT-7', time_utc), '%d/%m %H:%M ')
         || coalesce(temperature_c::VARCHAR::DECIMAL(38, 2)::VARCHAR, '-')
         || if(row_number() OVER in_order = 1
                 OR target_temperature_c IS DISTINCT FROM lag(target_temperature_c) OVER in_order,
               ' target→' || coalesce(target_temperature_c::VARCHAR::DECIMAL(38, 2)::VARCHAR, '-'),
               '') AS line
  FROM {{owned_controller_readings}}
  WINDOW in_order AS (PARTITION BY batch_id ORDER BY time_utc)
), texts AS (
  SELECT batch_id, count(line) AS line_count,
         coalesce(string_agg(line, chr(10) ORDER BY time_utc), '') AS series_text
  FROM batches
  LEFT JOIN rendered USING (batch_id)
  GROUP BY ALL
)
SELECT batch_id, line_count, length(series_text) AS char_count, series_text FROM texts
