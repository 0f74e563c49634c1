-- Distinct event types per sensor.
SELECT sensor_id, CAST(count(DISTINCT event_type) AS BIGINT) AS num_of_event_types
FROM sensor_events GROUP BY sensor_id ORDER BY sensor_id
