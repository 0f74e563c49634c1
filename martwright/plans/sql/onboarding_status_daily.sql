-- Every application on every day from its first change, with the status of its last change up to that day.
WITH daily AS (SELECT application_id, CAST(coalesce(modified_at, created_at) AS DATE) AS day,
    max_by(status, (coalesce(modified_at, created_at), modified_at IS NOT NULL, status)) AS status
  FROM onboarding_applications GROUP BY ALL),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM daily),
spans AS (SELECT application_id, status, day AS since, lag(status) OVER w AS before,
    coalesce(lead(day) OVER w, DATE '9999-12-31') AS until FROM daily WINDOW w AS (PARTITION BY application_id ORDER BY day))
SELECT d.day, s.status, count(*) AS applications,
  count(*) FILTER (WHERE s.since = d.day AND s.before IS DISTINCT FROM s.status) AS entered
FROM days d JOIN spans s ON d.day >= s.since AND d.day < s.until GROUP BY d.day, s.status
