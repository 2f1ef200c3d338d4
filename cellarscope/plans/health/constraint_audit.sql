-- Each checked column with the kinds of rule that apply, its values, and the values it may take.
WITH checks(table_name, column_name, kinds, cells, domain) AS (
  SELECT 'devices', 'device_id', ['unique', 'not_null'], list(device_id), NULL FROM devices
  UNION ALL SELECT 'devices', 'device_name', ['not_null'], list(device_name), NULL FROM devices
  UNION ALL SELECT 'devices', 'device_type', ['not_null', 'allowed'], list(device_type), 'types' FROM devices
  UNION ALL SELECT 'recipes', 'recipe_id', ['unique', 'not_null'], list(recipe_id), NULL FROM recipes
  UNION ALL SELECT 'recipes', 'name', ['not_null'], list(name), NULL FROM recipes
  UNION ALL SELECT 'yeasts', 'yeast_id', ['unique', 'not_null'], list(yeast_id), NULL FROM yeasts
  UNION ALL SELECT 'yeasts', 'name', ['not_null'], list(name), NULL FROM yeasts
  UNION ALL SELECT 'batches', 'batch_id', ['unique', 'not_null'], list(batch_id::TEXT), NULL FROM batches
  UNION ALL SELECT 'batches', 'start_date', ['not_null'], list(start_date::TEXT), NULL FROM batches
  UNION ALL SELECT 'batches', 'pill_device_id', ['refers', 'linked'], list(pill_device_id), 'devices'
            FROM batches
  UNION ALL SELECT 'batches', 'pill_device_id', ['one_active'],
                   list(if(status = 'active', pill_device_id, NULL)), NULL FROM batches
  UNION ALL SELECT 'batches', 'temp_controller_device_id', ['refers', 'linked'],
                   list(temp_controller_device_id), 'devices' FROM batches
  UNION ALL SELECT 'batches', 'recipe_id', ['refers', 'linked'], list(recipe_id), 'recipes' FROM batches
  UNION ALL SELECT 'pill_readings', 'id', ['unique', 'not_null'], list(id::TEXT), NULL FROM pill_readings
  UNION ALL SELECT 'pill_readings', 'device_id', ['refers', 'linked'], list(device_id), 'devices'
            FROM pill_readings
  UNION ALL SELECT 'pill_readings', 'time_utc', ['not_null'], list(epoch_us(time_utc)::TEXT), NULL
            FROM pill_readings
  UNION ALL SELECT 'pill_readings', 'time_utc', ['unique'], list(device_id || '@' || epoch_us(time_utc)),
                   NULL FROM pill_readings
  UNION ALL SELECT 'temp_controller_readings', 'id', ['unique', 'not_null'], list(id::TEXT), NULL
            FROM temp_controller_readings
  UNION ALL SELECT 'temp_controller_readings', 'device_id', ['refers', 'linked'], list(device_id),
                   'devices' FROM temp_controller_readings
  UNION ALL SELECT 'temp_controller_readings', 'time_utc', ['not_null'], list(epoch_us(time_utc)::TEXT),
                   NULL FROM temp_controller_readings
  UNION ALL SELECT 'temp_controller_readings', 'time_utc', ['unique'],
                   list(device_id || '@' || epoch_us(time_utc)), NULL FROM temp_controller_readings
  UNION ALL SELECT 'phase_log', 'log_id', ['unique', 'not_null'], list(log_id::TEXT), NULL FROM phase_log
  UNION ALL SELECT 'phase_log', 'batch_id', ['refers', 'linked'], list(batch_id::TEXT), 'batches'
            FROM phase_log
  UNION ALL SELECT 'control_log', 'log_id', ['unique', 'not_null'], list(log_id::TEXT), NULL
            FROM control_log
  UNION ALL SELECT 'control_log', 'device_id', ['refers', 'linked'], list(device_id), 'devices'
            FROM control_log
  UNION ALL SELECT 'control_log', 'action', ['not_null'], list(action), NULL FROM control_log
), domains(domain, cell) AS (
  SELECT 'types', unnest(['pill', 'temp_controller'])
  UNION SELECT 'devices', device_id FROM devices
  UNION SELECT 'recipes', recipe_id FROM recipes
  UNION SELECT 'batches', batch_id::TEXT FROM batches
), tallies AS (
  SELECT *, count(*) AS times
  FROM (SELECT * EXCLUDE (cells), unnest(cells) AS cell FROM checks)
  GROUP BY ALL
)
SELECT kind, table_name, column_name, coalesce(sum(times), 0)::BIGINT AS checked,
       coalesce(sum(times) FILTER (
         CASE WHEN kind IN ('unique', 'one_active') THEN t.cell IS NOT NULL AND times > 1
              WHEN kind IN ('not_null', 'linked') THEN t.cell IS NULL
              WHEN kind = 'refers' THEN t.cell IS NOT NULL AND d.cell IS NULL
              ELSE d.cell IS NULL END), 0)::BIGINT AS violations
FROM (SELECT table_name, column_name, kinds, unnest(kinds) AS kind FROM checks)
LEFT JOIN tallies t USING (table_name, column_name, kinds)
LEFT JOIN domains d ON d.domain = t.domain AND d.cell = t.cell
GROUP BY kind, table_name, column_name
