-- uses: _web_base
, w AS (SELECT c.conversion_id, a.domain_sessionid, a.channel,
    pow(2.0, -((epoch_us(c.converted_at) - epoch_us(a.session_start)) / 86400000000.0) / 7.0) AS wt
  FROM conv c LEFT JOIN assigned a ON a.conversion_id = c.conversion_id)
SELECT conversion_id, domain_sessionid, coalesce(channel, 'direct') AS channel,
  CASE WHEN domain_sessionid IS NULL THEN 1.0 ELSE wt / sum(wt) OVER (PARTITION BY conversion_id) END AS credit
FROM w
