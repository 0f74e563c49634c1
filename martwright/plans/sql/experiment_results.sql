-- uses: _web_base
, lists AS (SELECT c.event_id, c.event_time, coalesce(i.user_id, c.domain_userid) AS visitor, c.contexts
  FROM clean c LEFT JOIN identity i USING (domain_userid)
  WHERE c.domain_userid IS NOT NULL AND json_valid(contexts) AND json_type(contexts) = 'OBJECT' AND json_type(contexts, '$.data') = 'ARRAY'),
items AS (SELECT event_id, event_time, visitor, generate_subscripts(json_extract(contexts, '$.data[*]'), 1) AS entity_index,
    unnest(json_extract(contexts, '$.data[*]')) AS e FROM lists),
shown AS (SELECT *, json_extract_string(e, '$.data.experiment') AS experiment, json_extract_string(e, '$.data.variant') AS variant
  FROM items WHERE json_type(e, '$.data.experiment') = 'VARCHAR' AND json_type(e, '$.data.variant') = 'VARCHAR'),
visitors AS (SELECT experiment, visitor, arg_min(variant, (event_time, event_id, entity_index)) AS variant,
    min(event_time) AS since, count(DISTINCT variant) > 1 AS switched FROM shown GROUP BY experiment, visitor),
counts AS (SELECT experiment, variant, count(*) AS visitors, count(*) FILTER (WHERE switched) AS switched,
    count(*) FILTER (WHERE EXISTS (SELECT 1 FROM conv c WHERE c.usr = v.visitor AND c.converted_at >= v.since)) AS converted
  FROM visitors v GROUP BY experiment, variant),
compared AS (SELECT *, sum(visitors) OVER e AS n, sum(converted) OVER e AS k FROM counts WINDOW e AS (PARTITION BY experiment))
SELECT experiment, variant, visitors, switched, converted, converted / visitors AS conversion_rate,
  CASE WHEN n > visitors AND k > 0 AND k < n THEN (converted / visitors - (k - converted) / (n - visitors))
    / sqrt(k / n * (1 - k / n) * (1 / visitors + 1 / (n - visitors))) END AS z_score
FROM compared
