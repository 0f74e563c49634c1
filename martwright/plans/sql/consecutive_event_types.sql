-- Runs of equal event types over all readings in reading order (gaps and islands).
WITH s AS (SELECT event_type, row_number() OVER (ORDER BY reading_id)
             - row_number() OVER (PARTITION BY event_type ORDER BY reading_id) AS island FROM sensor_events),
runs AS (SELECT event_type, count(*) AS len FROM s GROUP BY event_type, island)
SELECT event_type, CAST(max(len) AS BIGINT) AS longest_run, CAST(count(*) AS BIGINT) AS runs
FROM runs WHERE len >= 3 GROUP BY event_type
