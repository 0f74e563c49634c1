-- Onboarded applications with their last non-NULL merchant and its current name.
WITH log AS (SELECT DISTINCT * FROM onboarding_applications),
w AS (
  SELECT DISTINCT application_id,
    last_value(merchant_account_id IGNORE NULLS) OVER (PARTITION BY application_id
      ORDER BY coalesce(modified_at, created_at), modified_at IS NOT NULL, status, opportunity_id NULLS FIRST,
      merchant_account_id NULLS FIRST, line_of_business NULLS FIRST, country NULLS FIRST,
      final_reviewer_id NULLS FIRST, loaded_at NULLS FIRST, created_at NULLS FIRST
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS merchant_account_id
  FROM log
)
SELECT w.application_id, w.merchant_account_id, m.merchant_name
FROM w LEFT JOIN dim_merchant m ON m.merchant_account_id = w.merchant_account_id
WHERE w.merchant_account_id IS NOT NULL
