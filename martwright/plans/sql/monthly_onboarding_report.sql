-- Monthly figures by region over the onboarding mart (the mart statement is inlined below).
WITH mart AS (
  SELECT * FROM (
    WITH log AS (SELECT DISTINCT * FROM onboarding_applications),
    w AS (
      SELECT application_id,
        min(created_at) OVER p AS created,
        last_value(status) OVER o AS current_status,
        last_value(merchant_account_id IGNORE NULLS) OVER o AS merchant_account_id,
        last_value(country IGNORE NULLS) OVER o AS country,
        min(CASE WHEN status = 'In Progress' THEN modified_at END) OVER p AS review_at,
        min(CASE WHEN status = 'Completed' THEN modified_at END) OVER p AS complete_at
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
    )
    SELECT a.application_id, CAST(date_trunc('month', a.created) AS DATE) AS application_created_month,
      a.current_status, a.merchant_account_id, c.region,
      CASE WHEN a.review_at IS NOT NULL THEN (SELECT count(*) FROM slots
        WHERE slot >= date_trunc('hour', a.created) AND slot <= date_trunc('hour', a.review_at)) END AS hours_to_initial_review,
      nullif(CASE WHEN a.complete_at IS NOT NULL THEN (SELECT count(DISTINCT CAST(slot AS DATE)) FROM slots
        WHERE slot >= date_trunc('hour', a.created) AND slot <= date_trunc('hour', a.complete_at)) END, 0) AS days_to_onboard
    FROM apps a
    LEFT JOIN dim_country c ON (CASE WHEN length(a.country) > 3 THEN c.country_iso_name = a.country
                                     ELSE c.country_iso3_code = a.country END)
  )
)
SELECT application_created_month, region, CAST(count(*) AS BIGINT) AS applications,
  CAST(count(*) FILTER (WHERE current_status = 'Completed') AS BIGINT) AS completed,
  CAST(count(DISTINCT merchant_account_id) AS BIGINT) AS onboarded_merchants,
  avg(hours_to_initial_review) AS avg_hours_to_initial_review, avg(days_to_onboard) AS avg_days_to_onboard
FROM mart GROUP BY application_created_month, region
