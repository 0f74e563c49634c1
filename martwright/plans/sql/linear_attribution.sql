-- uses: _web_base
SELECT c.conversion_id, a.domain_sessionid, coalesce(a.channel, 'direct') AS channel,
  CASE WHEN a.domain_sessionid IS NULL THEN 1.0 ELSE 1.0 / count(*) OVER (PARTITION BY c.conversion_id) END AS credit
FROM conv c LEFT JOIN assigned a ON a.conversion_id = c.conversion_id
