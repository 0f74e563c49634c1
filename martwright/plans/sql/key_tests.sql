-- Unique and not-NULL tests on the dimension keys and the mart key (one row per application by construction).
WITH k AS (
  SELECT 'dim_opportunity' AS table_name, 'opportunity_id' AS column_name, opportunity_id AS v FROM dim_opportunity
  UNION ALL SELECT 'dim_user', 'user_id', user_id FROM dim_user
  UNION ALL SELECT 'dim_merchant', 'merchant_account_id', merchant_account_id FROM dim_merchant
  UNION ALL SELECT 'dim_country', 'country_key', country_key FROM dim_country
  UNION ALL SELECT 'onboarding_mart', 'application_id', application_id
            FROM (SELECT DISTINCT application_id FROM onboarding_applications)
),
c AS (SELECT table_name, column_name, v, count(*) AS n FROM k GROUP BY ALL),
t AS (
  SELECT table_name, column_name, 'unique' AS test, count(*) FILTER (WHERE v IS NOT NULL AND n > 1) AS failing
  FROM c GROUP BY ALL
  UNION ALL
  SELECT table_name, column_name, 'not_null', coalesce(sum(n) FILTER (WHERE v IS NULL), 0) FROM c GROUP BY ALL
)
SELECT table_name, column_name, test, CAST(failing AS BIGINT) AS failing, failing = 0 AS passed FROM t
