-- Per application: distinct changes and its distinct statuses as a sorted list and as text.
SELECT application_id, CAST(count(*) AS BIGINT) AS changes, list_sort(list(DISTINCT status)) AS statuses,
  CAST(len(list(DISTINCT status)) AS INTEGER) AS distinct_statuses,
  array_to_string(list_sort(list(DISTINCT status)), ',') AS status_list
FROM (SELECT DISTINCT * FROM onboarding_applications) GROUP BY application_id
