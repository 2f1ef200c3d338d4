-- Each batch with its controller, its recipe and every yeast of the recipe's yeast name.
SELECT batch_id, yeast_id, d.device_name AS controller_name, r.name AS recipe_name, style_name,
       r.og AS recipe_og, r.fg AS recipe_fg,
       coalesce(list_transform(
         json_extract(try_cast(r.raw_data AS JSON), '$.fermentation.steps[*]'),
         lambda step: if(regexp_full_match(json_extract(step, '$.stepTemp'), '-?\d.*|"-?\d+(\.\d+)?"'),
                         (step ->> '$.stepTemp')::DOUBLE, NULL)), []) AS step_temps,
       min_temp_c, max_temp_c, attenuation
FROM batches b
LEFT JOIN devices d ON d.device_id = b.temp_controller_device_id
LEFT JOIN recipes r USING (recipe_id)
LEFT JOIN yeasts y ON lower(trim(y.name, ' ')) = lower(trim(r.yeast_name, ' '))
