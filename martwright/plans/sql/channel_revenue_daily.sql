-- uses: _web_base
, tx AS (SELECT domain_sessionid, count(*) AS n, sum(tr_total) AS revenue
  FROM clean WHERE event_name = 'transaction' AND domain_sessionid IS NOT NULL GROUP BY domain_sessionid)
SELECT CAST(timezone(coalesce(s.os_timezone, 'UTC'), s.session_start AT TIME ZONE 'UTC') AS DATE) AS local_date,
  sc.channel, CAST(count(*) AS BIGINT) AS sessions, CAST(count(t.n) AS BIGINT) AS converting_sessions,
  CAST(coalesce(sum(t.n), 0) AS BIGINT) AS transactions, sum(t.revenue) AS revenue
FROM sessions_full s JOIN session_channel sc USING (domain_sessionid) LEFT JOIN tx t USING (domain_sessionid)
GROUP BY 1, 2
