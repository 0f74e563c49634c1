-- Distinct sessions, distinct exactly-'mobile' sessions and their share per customer.
SELECT customer_id, CAST(count(DISTINCT session_id) AS BIGINT) AS total_sessions,
  CAST(count(DISTINCT CASE WHEN session_type = 'mobile' THEN session_id END) AS BIGINT) AS mobile_sessions,
  count(DISTINCT CASE WHEN session_type = 'mobile' THEN session_id END) * 1.0 / count(DISTINCT session_id) AS mobile_share
FROM app_sessions GROUP BY customer_id
