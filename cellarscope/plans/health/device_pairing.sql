-- The device that each pill's raw data points to.
WITH pills AS (
  SELECT device_id, try_cast(raw_data AS JSON) AS document,
         if(json_type(document, '$.pairedDeviceId') = 'VARCHAR',
            nullif(document ->> '$.pairedDeviceId', ''), NULL) AS paired_device_id,
         count(*) OVER (PARTITION BY trim(device_name, ' ')) - 1 AS namesakes
  FROM devices
  WHERE device_type = 'pill'
)
SELECT p.device_id, paired_device_id,
       CASE WHEN paired_device_id IS NULL THEN 'unpaired'
            WHEN d.device_id IS NULL THEN 'unknown_device'
            WHEN d.device_type <> 'temp_controller' THEN 'wrong_type'
            ELSE 'paired' END AS pairing,
       if(pairing = 'paired', trim(d.device_name, ' '), NULL) AS controller_name, namesakes
FROM pills p
LEFT JOIN devices d ON d.device_id = p.paired_device_id
