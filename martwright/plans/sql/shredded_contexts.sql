-- uses: _web_base
, objs AS (SELECT event_id, contexts FROM kept
           WHERE json_valid(contexts) AND json_type(contexts) = 'OBJECT' AND json_type(contexts, '$.data') = 'ARRAY'),
items AS (SELECT event_id, CAST(generate_subscripts(json_extract(contexts, '$.data[*]'), 1) AS INTEGER) AS entity_index,
                 unnest(json_extract(contexts, '$.data[*]')) AS e FROM objs)
SELECT event_id, entity_index,
  CASE WHEN json_type(e, '$.schema') = 'VARCHAR' THEN json_extract_string(e, '$.schema') END AS schema,
  CASE WHEN json_type(e, '$.data.experiment') = 'VARCHAR' THEN json_extract_string(e, '$.data.experiment') END AS experiment,
  CASE WHEN json_type(e, '$.data.variant') = 'VARCHAR' THEN json_extract_string(e, '$.data.variant') END AS variant,
  CASE WHEN json_type(e, '$.data.sku') = 'VARCHAR' THEN json_extract_string(e, '$.data.sku') END AS sku,
  CASE WHEN json_type(e, '$.data.price') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
       THEN CAST(json_extract(e, '$.data.price') AS DOUBLE) END AS price
FROM items
