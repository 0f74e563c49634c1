-- Elapsed and enumerated business hours from creation to the second distinct change.
WITH log AS (SELECT DISTINCT * FROM onboarding_applications),
numbered AS (
  SELECT *, coalesce(modified_at, created_at) AS change_at,
    row_number() OVER (PARTITION BY application_id ORDER BY coalesce(modified_at, created_at),
      modified_at IS NOT NULL, status, opportunity_id NULLS FIRST, merchant_account_id NULLS FIRST,
      line_of_business NULLS FIRST, country NULLS FIRST, final_reviewer_id NULLS FIRST, loaded_at NULLS FIRST,
      created_at NULLS FIRST) AS n,
    min(created_at) OVER (PARTITION BY application_id) AS created
  FROM log
),
ts_all AS (SELECT created_at AS t FROM log UNION ALL SELECT modified_at FROM log),
slots AS (
  SELECT s AS slot FROM (SELECT unnest(generate_series(
      (SELECT date_trunc('day', min(t)) - INTERVAL 1 DAY FROM ts_all),
      (SELECT date_trunc('day', max(t)) + INTERVAL 2 DAY FROM ts_all), INTERVAL 1 HOUR)) AS s)
  WHERE isodow(s) <= 5 AND hour(s) >= 9 AND hour(s) < 18
)
SELECT application_id, change_at AS second_change_at,
  CAST(date_diff('hour', date_trunc('hour', created), date_trunc('hour', change_at)) AS BIGINT) AS elapsed_hours,
  CAST((SELECT count(*) FROM slots WHERE slot >= date_trunc('hour', created)
        AND slot <= date_trunc('hour', change_at)) AS BIGINT) AS biz_hours
FROM numbered WHERE n = 2
