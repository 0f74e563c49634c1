-- MD5 surrogate key per (application_id, modified_at) with row and distinct-row counts.
WITH d AS (SELECT application_id, modified_at, count(*) AS distinct_rows
           FROM (SELECT DISTINCT * FROM onboarding_applications) GROUP BY ALL),
r AS (SELECT application_id, modified_at, count(*) AS rows FROM onboarding_applications GROUP BY ALL)
SELECT r.application_id, r.modified_at,
  md5(CAST(r.application_id AS VARCHAR) || '-' || coalesce(strftime(r.modified_at, '%Y-%m-%d %H:%M:%S.%f'), '')) AS change_key,
  CAST(r.rows AS BIGINT) AS rows, CAST(d.distinct_rows AS BIGINT) AS distinct_rows
FROM r JOIN d ON r.application_id = d.application_id AND r.modified_at IS NOT DISTINCT FROM d.modified_at
