-- Metrics of each monthly load against those of the load before.
WITH loads AS (SELECT *, CAST(date_trunc('month', loaded_at) AS DATE) AS run_month FROM onboarding_applications),
shares AS (SELECT run_month, count(*) AS n,
    {'application_id': count(application_id), 'status': count(status), 'opportunity_id': count(opportunity_id),
     'merchant_account_id': count(merchant_account_id), 'line_of_business': count(line_of_business),
     'country': count(country), 'final_reviewer_id': count(final_reviewer_id), 'created_at': count(created_at),
     'modified_at': count(modified_at), 'loaded_at': count(loaded_at)} AS filled
  FROM loads GROUP BY run_month),
metrics AS (SELECT run_month, 'row_count' AS metric, CAST(n AS DOUBLE) AS value FROM shares
  UNION ALL SELECT run_month, 'null_share:' || e.key, (n - e.value) / n FROM (
    SELECT run_month, n, unnest(map_entries(CAST(to_json(filled) AS MAP(VARCHAR, BIGINT)))) AS e FROM shares)),
compared AS (SELECT *, lag(value) OVER (PARTITION BY metric ORDER BY run_month) AS threshold FROM metrics)
SELECT run_month, metric, value, threshold,
  CASE WHEN metric = 'row_count' AND value < threshold / 2 OR metric <> 'row_count' AND value > 2 * threshold THEN 'failure'
       WHEN metric = 'row_count' AND value < threshold OR metric <> 'row_count' AND value > threshold THEN 'warning'
       ELSE 'pass' END AS status
FROM compared
