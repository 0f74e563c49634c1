-- One row per application; business durations counted on an enumerated hourly calendar.
WITH log AS (SELECT DISTINCT * FROM onboarding_applications),
w AS (
  SELECT application_id,
    min(created_at) OVER p AS created,
    last_value(status) OVER o AS current_status,
    last_value(merchant_account_id IGNORE NULLS) OVER o AS merchant_account_id,
    last_value(opportunity_id IGNORE NULLS) OVER o AS opportunity_id,
    last_value(final_reviewer_id IGNORE NULLS) OVER o AS final_reviewer_id,
    last_value(country IGNORE NULLS) OVER o AS country,
    min(CASE WHEN status = 'In Progress' THEN modified_at END) OVER p AS review_at,
    min(CASE WHEN status = 'Completed' THEN modified_at END) OVER p AS complete_at,
    max(coalesce(modified_at, created_at)) OVER p AS last_event_at
  FROM log
  WINDOW p AS (PARTITION BY application_id),
         o AS (PARTITION BY application_id ORDER BY coalesce(modified_at, created_at), modified_at IS NOT NULL,
               status, opportunity_id NULLS FIRST, merchant_account_id NULLS FIRST, line_of_business NULLS FIRST,
               country NULLS FIRST, final_reviewer_id NULLS FIRST, loaded_at NULLS FIRST, created_at NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
apps AS (SELECT DISTINCT * FROM w),
ts_all AS (SELECT created_at AS t FROM log UNION ALL SELECT modified_at FROM log),
slots AS (
  SELECT s AS slot FROM (SELECT unnest(generate_series(
      (SELECT date_trunc('day', min(t)) - INTERVAL 1 DAY FROM ts_all),
      (SELECT date_trunc('day', max(t)) + INTERVAL 2 DAY FROM ts_all), INTERVAL 1 HOUR)) AS s)
  WHERE isodow(s) <= 5 AND hour(s) >= 9 AND hour(s) < 18
),
measured AS (
  SELECT a.*,
    CASE WHEN a.review_at IS NOT NULL THEN (SELECT count(*) FROM slots
      WHERE slot >= date_trunc('hour', a.created) AND slot <= date_trunc('hour', a.review_at)) END AS review_slots,
    CASE WHEN a.complete_at IS NOT NULL THEN (SELECT count(DISTINCT CAST(slot AS DATE)) FROM slots
      WHERE slot >= date_trunc('hour', a.created) AND slot <= date_trunc('hour', a.complete_at)) END AS complete_days
  FROM apps a
)
SELECT m.application_id,
  CAST(date_trunc('month', m.created) AS DATE) AS application_created_month,
  m.current_status, c.risk_level, m.merchant_account_id, dm.merchant_name,
  c.country_iso_name AS country_full_name, c.region,
  o.sales_rep AS sales_rep_name, o.lead_source_bucket, u.user_name AS final_reviewer_name,
  CAST(m.review_slots AS BIGINT) AS hours_to_initial_review,
  CAST(nullif(m.complete_days, 0) AS BIGINT) AS days_to_onboard,
  m.last_event_at
FROM measured m
LEFT JOIN dim_country c ON (CASE WHEN length(m.country) > 3 THEN c.country_iso_name = m.country
                                 ELSE c.country_iso3_code = m.country END)
LEFT JOIN dim_merchant dm ON dm.merchant_account_id = m.merchant_account_id
LEFT JOIN dim_opportunity o ON o.opportunity_id = m.opportunity_id
LEFT JOIN dim_user u ON u.user_id = m.final_reviewer_id
