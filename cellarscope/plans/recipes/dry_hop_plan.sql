-- The dry hops of each recipe, by day and then by their place in the recipe.
WITH hops AS (
  SELECT recipe_id, unnest(listed) AS hop, generate_subscripts(listed, 1) AS place
  FROM (SELECT recipe_id, json_extract(try_cast(raw_data AS JSON), '$.hops[*]') AS listed FROM recipes)
), dry AS (
  SELECT *, list_transform(json_extract(hop, ['$.time', '$.amount']), lambda v:
              if(regexp_full_match(v, '-?\d.*|"-?\d+(\.\d+)?"'), (v ->> '$')::DOUBLE, NULL)) AS numbers
  FROM hops
  WHERE json_type(hop, '$.use') = 'VARCHAR' AND (hop ->> '$.use') ILIKE '%dry%'
)
SELECT recipe_id,
       row_number() OVER (PARTITION BY recipe_id ORDER BY numbers[1] NULLS LAST, place)::INT AS position,
       numbers[1] AS hop_day, hop ->> '$.name' AS hop_name, numbers[2] AS amount_g
FROM dry
