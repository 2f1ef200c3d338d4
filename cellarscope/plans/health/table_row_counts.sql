-- The number of rows in each stored table.
SELECT 'devices' AS table_name, count(*) AS row_count FROM devices
UNION ALL SELECT 'recipes', count(*) FROM recipes
UNION ALL SELECT 'yeasts', count(*) FROM yeasts
UNION ALL SELECT 'batches', count(*) FROM batches
UNION ALL SELECT 'pill_readings', count(*) FROM pill_readings
UNION ALL SELECT 'temp_controller_readings', count(*) FROM temp_controller_readings
UNION ALL SELECT 'phase_log', count(*) FROM phase_log
UNION ALL SELECT 'control_log', count(*) FROM control_log
