-- The yeast table after the last good item of each id has replaced or joined the stored rows.
WITH winners AS (
  SELECT item, fetched_at,
         list_transform(json_extract(item, ['laboratory', 'productId', 'flocculation', 'bestFor']), lambda v:
           if(json_type(v) = 'VARCHAR', replace(nullif(v ->> '$', 'null'), ',', '，'), NULL)) AS texts,
         list_transform(json_extract(item, ['minTemp', 'maxTemp', 'attenuation', 'minAttenuation',
                                            'maxAttenuation']), lambda v:
           if(regexp_full_match(v, '-?\d.*|"-?\d+(\.\d+)?"'), (v ->> '$')::DOUBLE, NULL)) AS numbers
  FROM {{response_items}}
  WHERE endpoint = 'yeasts'
    AND json_type(item, '$._id') = 'VARCHAR' AND json_type(item, '$.name') = 'VARCHAR'
  QUALIFY row_number() OVER (PARTITION BY item ->> '_id'
                             ORDER BY fetched_at DESC, response_id DESC, place DESC) = 1
), incoming AS (
  SELECT item ->> '_id' AS yeast_id, replace(item ->> 'name', ',', '，') AS name,
         texts[1] AS laboratory, texts[2] AS product_id, numbers[1] AS min_temp_c,
         numbers[2] AS max_temp_c, numbers[3] AS attenuation, numbers[4] AS min_attenuation,
         numbers[5] AS max_attenuation, texts[3] AS flocculation, texts[4] AS best_for,
         fetched_at AS last_synced_at
  FROM winners
)
SELECT *, if(yeast_id IN (SELECT yeast_id FROM yeasts), 'updated', 'inserted') AS change
FROM incoming
UNION ALL
SELECT * EXCLUDE (raw_data), 'kept' FROM yeasts ANTI JOIN incoming USING (yeast_id)
