-- The kinds of value that each field of each endpoint holds.
WITH items AS {{response_items}},
needed(endpoint, field) AS (
  VALUES ('hydrometers', 'id'), ('hydrometers', 'name'), ('controllers', 'id'), ('controllers', 'name'),
         ('recipes', '_id'), ('recipes', 'name'), ('yeasts', '_id'), ('yeasts', 'name'),
         ('pill_telemetry', 'createdOn'), ('controller_telemetry', 'createdOn')
), fields AS (
  SELECT endpoint, field, bool_or(required) AS required
  FROM (SELECT endpoint, unnest(json_keys(item)) AS field, false AS required FROM items
        UNION ALL
        SELECT *, true FROM needed)
  GROUP BY ALL
), kinds AS (
  SELECT endpoint, field, required, json_extract(item, '/' || field) AS value,
         CASE WHEN NOT list_contains(json_keys(item), field) THEN 'absent'
              WHEN value IS NULL OR value::VARCHAR IN ('null', '"null"', '"undefined"') THEN 'null'
              WHEN json_type(value) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
              WHEN regexp_full_match(value, '"-?\d+(\.\d+)?"') THEN 'numeric_text'
              WHEN json_type(value) = 'VARCHAR' THEN 'text'
              ELSE 'other' END AS kind
  FROM fields
  JOIN items USING (endpoint)
)
SELECT endpoint, field, required, count(*) AS items,
       count(*) FILTER (kind = 'absent') AS absent_count,
       count(*) FILTER (kind = 'null') AS null_count,
       count(*) FILTER (kind = 'number') AS number_count,
       count(*) FILTER (kind = 'numeric_text') AS numeric_text_count,
       count(*) FILTER (kind = 'text') AS text_count,
       count(*) FILTER (kind = 'other') AS other_count
FROM kinds
GROUP BY ALL
