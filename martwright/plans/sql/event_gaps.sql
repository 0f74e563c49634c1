-- uses: _web_base
SELECT event_id, domain_userid, event_time,
  CAST(floor(epoch(event_time)) - floor(epoch(lag(event_time) OVER (PARTITION BY domain_userid ORDER BY event_time, event_id))) AS BIGINT) AS gap_s
FROM kept WHERE domain_userid IS NOT NULL
