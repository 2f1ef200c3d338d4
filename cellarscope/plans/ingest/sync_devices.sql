-- The device table after the last good item of each id has replaced or joined the stored rows.
WITH incoming AS (
  SELECT item ->> 'id' AS device_id, item ->> 'name' AS device_name,
         if(endpoint = 'hydrometers', 'pill', 'temp_controller') AS device_type,
         fetched_at AS last_synced_at,
         to_json(map_from_entries(list_sort(map_entries(item::MAP(VARCHAR, JSON)))))::VARCHAR AS raw_data
  FROM {{response_items}}
  WHERE endpoint IN ('hydrometers', 'controllers')
    AND json_type(item, '$.id') = 'VARCHAR' AND json_type(item, '$.name') = 'VARCHAR'
  QUALIFY row_number() OVER (PARTITION BY device_id
                             ORDER BY fetched_at DESC, response_id DESC, place DESC) = 1
)
SELECT *, if(device_id IN (SELECT device_id FROM devices), 'updated', 'inserted') AS change
FROM incoming
UNION ALL
SELECT *, 'kept' FROM devices ANTI JOIN incoming USING (device_id)
