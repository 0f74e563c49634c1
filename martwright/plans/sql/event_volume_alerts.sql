WITH counts AS (SELECT CAST(collector_tstamp AS DATE) AS day, event_name, count(*) AS events FROM web_events GROUP BY ALL),
days AS (SELECT event_name, CAST(unnest(generate_series(min(day), (SELECT max(day) FROM counts), INTERVAL 1 DAY)) AS DATE) AS day
  FROM counts GROUP BY event_name),
full_counts AS (SELECT d.day, d.event_name, coalesce(c.events, 0) AS events FROM days d LEFT JOIN counts c USING (day, event_name)),
compared AS (SELECT f.day, f.event_name, f.events, (SELECT avg(p.events) FROM full_counts p
    WHERE p.event_name = f.event_name AND f.day - p.day IN (7, 14, 21, 28)) AS expected FROM full_counts f)
SELECT day, event_name, events, expected, CASE WHEN expected IS NULL THEN 'pass' WHEN events = 0 AND expected > 0 THEN 'failure'
  WHEN events < expected / 2 OR events > expected * 2 THEN 'warning' ELSE 'pass' END AS status FROM compared
