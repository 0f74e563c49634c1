-- Date functions on each distinct change row.
WITH t AS (SELECT DISTINCT * FROM onboarding_applications),
a AS (SELECT *, coalesce(modified_at, created_at) AS chg FROM t)
SELECT application_id, created_at, modified_at, loaded_at, CAST(isodow(chg) AS INTEGER) AS weekday,
  CAST(hour(chg) AS INTEGER) AS hour, chg + INTERVAL 1 HOUR AS plus_hour,
  CAST(CAST(chg AS DATE) + INTERVAL 1 DAY AS DATE) AS next_day, CAST(CAST(chg AS DATE) + INTERVAL 1 MONTH AS DATE) AS next_month,
  CAST(date_diff('day', CAST(created_at AS DATE), CAST(chg AS DATE)) AS BIGINT) AS days,
  CAST(date_diff('hour', date_trunc('hour', created_at), date_trunc('hour', chg)) AS BIGINT) AS hours,
  CAST(date_diff('second', date_trunc('second', created_at), date_trunc('second', chg)) AS BIGINT) AS seconds,
  CAST(date_trunc('month', chg) AS DATE) AS month, date_trunc('hour', chg) AS hour_start, CAST(chg AS DATE) AS change_date,
  CAST(chg AS DATE) AS parsed_date, TIMESTAMP '1970-01-01' + to_milliseconds(CAST(floor(epoch_us(chg) / 1000) AS BIGINT)) AS from_millis
FROM a
