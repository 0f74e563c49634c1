-- Applications and distinct onboarded merchants per application-created month.
WITH log AS (SELECT DISTINCT * FROM onboarding_applications),
w AS (
  SELECT DISTINCT application_id,
    min(created_at) OVER (PARTITION BY application_id) AS created,
    last_value(merchant_account_id IGNORE NULLS) OVER (PARTITION BY application_id
      ORDER BY coalesce(modified_at, created_at), modified_at IS NOT NULL, status, opportunity_id NULLS FIRST,
      merchant_account_id NULLS FIRST, line_of_business NULLS FIRST, country NULLS FIRST,
      final_reviewer_id NULLS FIRST, loaded_at NULLS FIRST, created_at NULLS FIRST
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS merchant_account_id
  FROM log
)
SELECT CAST(date_trunc('month', created) AS DATE) AS application_created_month,
  CAST(count(*) AS BIGINT) AS applications, CAST(count(DISTINCT merchant_account_id) AS BIGINT) AS onboarded_merchants
FROM w GROUP BY 1
