-- Moves between statuses; hours counted on an enumerated hourly calendar.
WITH changes AS (SELECT DISTINCT application_id, coalesce(modified_at, created_at) AS since, modified_at IS NOT NULL AS changed,
    status FROM onboarding_applications),
marked AS (SELECT *, lag(status) OVER (PARTITION BY application_id ORDER BY since, changed, status) AS before FROM changes),
stays AS (SELECT application_id, status, since, lead(status) OVER w AS next_status, lead(since) OVER w AS until
  FROM marked WHERE before IS NULL OR before <> status WINDOW w AS (PARTITION BY application_id ORDER BY since, changed, status)),
slots AS (SELECT s AS slot FROM (SELECT unnest(generate_series((SELECT date_trunc('day', min(since)) FROM changes),
    (SELECT date_trunc('day', max(since)) + INTERVAL 1 DAY FROM changes), INTERVAL 1 HOUR)) AS s)
  WHERE isodow(s) <= 5 AND hour(s) BETWEEN 9 AND 17),
measured AS (SELECT *, CASE WHEN until IS NOT NULL THEN (SELECT count(*) FROM slots
    WHERE slot >= date_trunc('hour', since) AND slot <= date_trunc('hour', until)) END AS hours FROM stays)
SELECT status, next_status, count(*) AS stays, count(DISTINCT application_id) AS applications,
  avg(hours) AS avg_biz_hours, max(hours) AS max_biz_hours
FROM measured GROUP BY status, next_status
