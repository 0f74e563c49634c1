-- Conditional functions on each distinct change row.
SELECT application_id, status, modified_at, loaded_at,
  CASE WHEN status = 'Completed' THEN 'done' WHEN status IN ('New', 'Pending') THEN 'waiting' ELSE 'other' END AS stage,
  status IN ('Rejected', 'Withdrawn') AS closed, modified_at IS NULL AS creation_row,
  merchant_account_id IS NOT DISTINCT FROM opportunity_id AS same_ids, coalesce(modified_at, created_at) AS change_at,
  nullif(final_reviewer_id % 12, 0) AS reviewer_slot, least(created_at, loaded_at) AS first_seen,
  CASE WHEN final_reviewer_id % 7 <> 0 THEN final_reviewer_id / (final_reviewer_id % 7) END AS ratio
FROM (SELECT DISTINCT * FROM onboarding_applications)
