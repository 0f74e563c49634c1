-- Per application: elapsed and enumerated business durations from opportunity, to review, to completion.
WITH log AS (SELECT DISTINCT * FROM onboarding_applications),
w AS (
  SELECT application_id,
    min(created_at) OVER p AS created,
    last_value(opportunity_id IGNORE NULLS) OVER o AS opportunity_id,
    min(CASE WHEN status = 'In Progress' THEN modified_at END) OVER p AS review_at,
    min(CASE WHEN status = 'Completed' THEN modified_at END) OVER p AS complete_at
  FROM log
  WINDOW p AS (PARTITION BY application_id),
         o AS (PARTITION BY application_id ORDER BY coalesce(modified_at, created_at), modified_at IS NOT NULL,
               status, opportunity_id NULLS FIRST, merchant_account_id NULLS FIRST, line_of_business NULLS FIRST,
               country NULLS FIRST, final_reviewer_id NULLS FIRST, loaded_at NULLS FIRST, created_at NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
apps AS (SELECT DISTINCT a.*, o.created_at AS opportunity_at FROM w a
         LEFT JOIN dim_opportunity o ON o.opportunity_id = a.opportunity_id),
ts_all AS (SELECT created_at AS t FROM log UNION ALL SELECT modified_at FROM log
           UNION ALL SELECT created_at FROM dim_opportunity),
slots AS (
  SELECT s AS slot FROM (SELECT unnest(generate_series(
      (SELECT date_trunc('day', min(t)) - INTERVAL 1 DAY FROM ts_all),
      (SELECT date_trunc('day', max(t)) + INTERVAL 8 DAY FROM ts_all), INTERVAL 1 HOUR)) AS s)
  WHERE isodow(s) <= 5 AND hour(s) >= 9 AND hour(s) < 18
),
started AS (
  SELECT a.*, (SELECT min(slot) FROM slots WHERE slot >= date_trunc('hour', a.created)) AS business_start
  FROM apps a
)
SELECT s.application_id,
  CAST(date_diff('hour', date_trunc('hour', s.opportunity_at), date_trunc('hour', s.created)) AS BIGINT) AS opp_to_app_hours,
  CAST(CASE WHEN s.opportunity_at IS NOT NULL THEN nullif((SELECT count(*) FROM slots
       WHERE slot >= date_trunc('hour', s.opportunity_at) AND slot <= s.business_start), 0) END AS BIGINT) AS opp_to_app_biz_hours,
  CAST(date_diff('hour', date_trunc('hour', s.created), date_trunc('hour', s.review_at)) AS BIGINT) AS review_hours,
  CAST(CASE WHEN s.review_at IS NOT NULL THEN (SELECT count(*) FROM slots
       WHERE slot >= date_trunc('hour', s.created) AND slot <= date_trunc('hour', s.review_at)) END AS BIGINT) AS review_biz_hours,
  CAST(date_diff('day', CAST(s.created AS DATE), CAST(s.complete_at AS DATE)) AS BIGINT) AS days_to_complete,
  CAST(CASE WHEN s.complete_at IS NOT NULL THEN nullif((SELECT count(DISTINCT CAST(slot AS DATE)) FROM slots
       WHERE slot >= date_trunc('hour', s.created) AND slot <= date_trunc('hour', s.complete_at)), 0) END AS BIGINT) AS biz_days_to_complete
FROM started s
