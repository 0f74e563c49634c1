-- uses: _web_base
, converting AS (SELECT DISTINCT domain_sessionid FROM clean WHERE event_name = 'transaction' AND domain_sessionid IS NOT NULL)
SELECT p.page_urlhost AS host, p.page_urlpath AS path, CAST(count(*) AS BIGINT) AS views,
  CAST(count(DISTINCT p.domain_userid) AS BIGINT) AS visitors, CAST(sum(p.time_engaged_in_s) AS BIGINT) AS time_engaged_in_s,
  count(*) FILTER (WHERE p.bounced) * 1.0 / count(*) AS bounce_rate,
  count(*) FILTER (WHERE c.domain_sessionid IS NOT NULL) * 1.0 / count(*) AS converting_share
FROM pv_idx p LEFT JOIN converting c ON c.domain_sessionid = p.domain_sessionid
GROUP BY p.page_urlhost, p.page_urlpath
