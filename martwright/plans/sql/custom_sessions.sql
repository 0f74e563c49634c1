-- uses: _web_base
, g AS (SELECT event_id, domain_userid, event_time,
    CASE WHEN lag(event_time) OVER w IS NULL OR event_time > lag(event_time) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
  FROM clean WHERE domain_userid IS NOT NULL WINDOW w AS (PARTITION BY domain_userid ORDER BY event_time, event_id)),
n AS (SELECT *, sum(new_session) OVER (PARTITION BY domain_userid ORDER BY event_time, event_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_index FROM g)
SELECT event_id, domain_userid, CAST(session_index AS BIGINT) AS session_index,
  min(event_time) OVER (PARTITION BY domain_userid, session_index) AS session_start FROM n
