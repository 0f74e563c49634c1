-- uses: _web_base
, raw AS (SELECT event_id, 'event' AS origin, CAST(unstruct_event AS JSON) AS e FROM kept WHERE json_valid(unstruct_event)
  UNION ALL
  SELECT event_id, 'entity', unnest(json_extract(contexts, '$.data[*]')) FROM kept
  WHERE json_valid(contexts) AND json_type(contexts) = 'OBJECT' AND json_type(contexts, '$.data') = 'ARRAY'),
records AS (SELECT origin, json_extract_string(e, '$.schema') AS schema, json_extract(e, '$.data') AS data FROM raw
  WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.schema') = 'VARCHAR' AND json_type(e, '$.data') = 'OBJECT'),
fields AS (SELECT origin, schema, field, json_type(data, '$."' || field || '"') AS t
  FROM (SELECT origin, schema, data, unnest(json_keys(data)) AS field FROM records)),
totals AS (SELECT origin, schema, count(*) AS records FROM records GROUP BY ALL)
SELECT origin, schema, field, CASE WHEN filled = 0 THEN 'string' WHEN filled = booleans THEN 'boolean'
  WHEN filled = whole THEN 'bigint' WHEN filled = numbers THEN 'double' ELSE 'string' END AS type, records, filled
FROM (SELECT origin, schema, field, count(*) FILTER (WHERE t <> 'NULL') AS filled, count(*) FILTER (WHERE t = 'BOOLEAN') AS booleans,
    count(*) FILTER (WHERE t IN ('BIGINT', 'UBIGINT')) AS whole, count(*) FILTER (WHERE t IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')) AS numbers
  FROM fields GROUP BY ALL) JOIN totals USING (origin, schema)
