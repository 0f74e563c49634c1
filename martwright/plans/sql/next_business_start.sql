-- The first weekday 09:00-17:00 slot at or after each application's creation hour.
WITH apps AS (SELECT application_id, min(created_at) AS created_at FROM onboarding_applications GROUP BY 1),
slots AS (
  SELECT s AS slot FROM (SELECT unnest(generate_series(
      (SELECT date_trunc('day', min(created_at)) FROM apps),
      (SELECT date_trunc('day', max(created_at)) + INTERVAL 5 DAY FROM apps), INTERVAL 1 HOUR)) AS s)
  WHERE isodow(s) <= 5 AND hour(s) >= 9 AND hour(s) < 18
),
started AS (
  SELECT a.*, (SELECT min(slot) FROM slots WHERE slot >= date_trunc('hour', a.created_at)) AS business_start FROM apps a
)
SELECT application_id, created_at, business_start,
  CAST(date_diff('hour', date_trunc('hour', created_at), business_start) AS BIGINT) AS waiting_hours
FROM started
