-- Newest load time per raw source, its age at 2021-07-01 in whole seconds and pass/warn at six hours.
WITH n AS (
  SELECT 'onboarding_applications' AS table_name, max(loaded_at) AS newest FROM onboarding_applications
  UNION ALL SELECT 'web_events', max(collector_tstamp) FROM web_events
  UNION ALL SELECT 'web_page_context', max(root_tstamp) FROM web_page_context
),
a AS (SELECT table_name, newest,
  CAST(floor((epoch_us(TIMESTAMP '2021-07-01 00:00:00') - epoch_us(newest)) / 1000000.0) AS BIGINT) AS age_seconds FROM n)
SELECT table_name, newest, age_seconds,
  CASE WHEN age_seconds IS NOT NULL AND age_seconds <= 21600 THEN 'pass' ELSE 'warn' END AS status FROM a
