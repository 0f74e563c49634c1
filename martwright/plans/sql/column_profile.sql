-- Rows, NULLs, distinct values and text forms of the least and greatest value of each change-log column.
WITH t AS (SELECT * FROM onboarding_applications),
p AS (
  SELECT 'application_id' AS column_name, count(*) AS rows, count(*) - count(application_id) AS nulls,
    count(DISTINCT application_id) AS distinct_values, CAST(min(application_id) AS VARCHAR) AS min_value,
    CAST(max(application_id) AS VARCHAR) AS max_value FROM t
  UNION ALL SELECT 'status', count(*), count(*) - count(status), count(DISTINCT status), min(status), max(status) FROM t
  UNION ALL SELECT 'opportunity_id', count(*), count(*) - count(opportunity_id), count(DISTINCT opportunity_id),
    CAST(min(opportunity_id) AS VARCHAR), CAST(max(opportunity_id) AS VARCHAR) FROM t
  UNION ALL SELECT 'merchant_account_id', count(*), count(*) - count(merchant_account_id), count(DISTINCT merchant_account_id),
    CAST(min(merchant_account_id) AS VARCHAR), CAST(max(merchant_account_id) AS VARCHAR) FROM t
  UNION ALL SELECT 'line_of_business', count(*), count(*) - count(line_of_business), count(DISTINCT line_of_business),
    min(line_of_business), max(line_of_business) FROM t
  UNION ALL SELECT 'country', count(*), count(*) - count(country), count(DISTINCT country), min(country), max(country) FROM t
  UNION ALL SELECT 'final_reviewer_id', count(*), count(*) - count(final_reviewer_id), count(DISTINCT final_reviewer_id),
    CAST(min(final_reviewer_id) AS VARCHAR), CAST(max(final_reviewer_id) AS VARCHAR) FROM t
  UNION ALL SELECT 'created_at', count(*), count(*) - count(created_at), count(DISTINCT created_at),
    strftime(min(created_at), '%Y-%m-%d %H:%M:%S.%f'), strftime(max(created_at), '%Y-%m-%d %H:%M:%S.%f') FROM t
  UNION ALL SELECT 'modified_at', count(*), count(*) - count(modified_at), count(DISTINCT modified_at),
    strftime(min(modified_at), '%Y-%m-%d %H:%M:%S.%f'), strftime(max(modified_at), '%Y-%m-%d %H:%M:%S.%f') FROM t
  UNION ALL SELECT 'loaded_at', count(*), count(*) - count(loaded_at), count(DISTINCT loaded_at),
    strftime(min(loaded_at), '%Y-%m-%d %H:%M:%S.%f'), strftime(max(loaded_at), '%Y-%m-%d %H:%M:%S.%f') FROM t
)
SELECT column_name, CAST(rows AS BIGINT) AS rows, CAST(nulls AS BIGINT) AS nulls,
  CAST(distinct_values AS BIGINT) AS distinct_values, min_value, max_value FROM p
