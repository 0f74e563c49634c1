-- (application_id, modified_at) pairs with two or more distinct rows and their sorted distinct statuses.
SELECT application_id, modified_at, CAST(count(*) AS BIGINT) AS distinct_rows,
  list_sort(list(DISTINCT status) FILTER (WHERE status IS NOT NULL)) AS statuses
FROM (SELECT DISTINCT * FROM onboarding_applications)
GROUP BY application_id, modified_at HAVING count(*) >= 2
