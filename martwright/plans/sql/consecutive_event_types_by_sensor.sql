-- Runs of equal event types within each sensor's readings (gaps and islands).
WITH s AS (SELECT sensor_id, event_type,
             row_number() OVER (PARTITION BY sensor_id ORDER BY reading_id)
             - row_number() OVER (PARTITION BY sensor_id, event_type ORDER BY reading_id) AS island FROM sensor_events),
runs AS (SELECT sensor_id, event_type, count(*) AS len FROM s GROUP BY sensor_id, event_type, island)
SELECT sensor_id, event_type, CAST(max(len) AS BIGINT) AS longest_run, CAST(count(*) AS BIGINT) AS runs
FROM runs WHERE len >= 3 GROUP BY sensor_id, event_type
