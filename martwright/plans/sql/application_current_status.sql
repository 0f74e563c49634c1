-- Status and time of each application's latest change.
WITH log AS (SELECT DISTINCT * FROM onboarding_applications),
ranked AS (
  SELECT application_id, status, coalesce(modified_at, created_at) AS status_at,
    row_number() OVER (PARTITION BY application_id ORDER BY coalesce(modified_at, created_at) DESC,
      modified_at IS NOT NULL DESC, status DESC, opportunity_id DESC NULLS LAST, merchant_account_id DESC NULLS LAST,
      line_of_business DESC NULLS LAST, country DESC NULLS LAST, final_reviewer_id DESC NULLS LAST,
      loaded_at DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
  FROM log
)
SELECT application_id, status AS current_status, status_at FROM ranked WHERE rn = 1
