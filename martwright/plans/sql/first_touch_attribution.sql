-- uses: _web_base
, pick AS (SELECT * FROM (SELECT a.*, row_number() OVER (PARTITION BY conversion_id ORDER BY session_start, domain_sessionid) AS r
           FROM assigned a) WHERE r = 1)
SELECT c.conversion_id, c.usr AS attributed_user_id, c.converted_at, p.domain_sessionid,
  coalesce(p.channel, 'direct') AS channel, 1.0 AS credit
FROM conv c LEFT JOIN pick p ON p.conversion_id = c.conversion_id
