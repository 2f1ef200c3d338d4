-- The recipe table after the last good item of each id has replaced or joined the stored rows.
WITH winners AS (
  SELECT item, fetched_at,
         list_transform(json_extract(item, ['$.style.name', '$.yeasts[0].name']), lambda v:
           if(json_type(v) = 'VARCHAR', replace(nullif(v ->> '$', 'null'), ',', '，'), NULL)) AS texts,
         list_transform(json_extract(item, ['$.og', '$.fg', '$.fermentation.steps[0].stepTemp']), lambda v:
           if(regexp_full_match(v, '-?\d.*|"-?\d+(\.\d+)?"'), (v ->> '$')::DOUBLE, NULL)) AS numbers
  FROM {{response_items}}
  WHERE endpoint = 'recipes'
    AND json_type(item, '$._id') = 'VARCHAR' AND json_type(item, '$.name') = 'VARCHAR'
  QUALIFY row_number() OVER (PARTITION BY item ->> '_id'
                             ORDER BY fetched_at DESC, response_id DESC, place DESC) = 1
), incoming AS (
  SELECT item ->> '_id' AS recipe_id, replace(item ->> 'name', ',', '，') AS name,
         texts[1] AS style_name, numbers[1] AS og, numbers[2] AS fg, texts[2] AS yeast_name,
         numbers[3] AS fermentation_temp_c, fetched_at AS last_synced_at
  FROM winners
)
SELECT *, if(recipe_id IN (SELECT recipe_id FROM recipes), 'updated', 'inserted') AS change
FROM incoming
UNION ALL
SELECT * EXCLUDE (raw_data), 'kept' FROM recipes ANTI JOIN incoming USING (recipe_id)
