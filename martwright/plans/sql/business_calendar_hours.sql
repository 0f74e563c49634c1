-- Weekday 09:00-17:00 slots from the first month of the log to two months past its last change.
WITH b AS (
  SELECT CAST(date_trunc('month', min(created_at)) AS TIMESTAMP) AS s,
         CAST(date_trunc('month', max(coalesce(modified_at, created_at))) + INTERVAL 2 MONTH AS TIMESTAMP) AS e
  FROM onboarding_applications
),
h AS (SELECT unnest(generate_series((SELECT s FROM b), (SELECT e FROM b) - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS date_hour)
SELECT date_hour, CAST(date_hour AS DATE) AS business_date, CAST(isodow(date_hour) AS INTEGER) AS weekday,
  CAST(hour(date_hour) AS INTEGER) AS hour
FROM h WHERE isodow(date_hour) <= 5 AND hour(date_hour) >= 9 AND hour(date_hour) < 18
