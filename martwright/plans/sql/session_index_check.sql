-- Devices whose highest client session index differs from the distinct sessions seen.
SELECT domain_userid, CAST(count(DISTINCT domain_sessionid) AS BIGINT) AS sessions, max(domain_sessionidx) AS max_index
FROM web_events WHERE domain_userid IS NOT NULL GROUP BY domain_userid
HAVING max(domain_sessionidx) IS NULL OR count(DISTINCT domain_sessionid) <> max(domain_sessionidx)
