-- uses: _web_base
, steps AS (SELECT *, lag(channel) OVER (PARTITION BY conversion_id ORDER BY session_start, domain_sessionid) AS before FROM assigned),
paths AS (SELECT conversion_id, count(*) AS touches, min(session_start) AS first_at,
    string_agg(channel, ' > ' ORDER BY session_start, domain_sessionid) FILTER (WHERE before IS DISTINCT FROM channel) AS path
  FROM steps GROUP BY conversion_id)
SELECT coalesce(p.path, 'direct') AS path, count(*) AS conversions, CAST(coalesce(sum(p.touches), 0) AS BIGINT) AS touches,
  avg((epoch_us(c.converted_at) - epoch_us(p.first_at)) / 86400000000.0) AS avg_days_to_convert
FROM conv c LEFT JOIN paths p USING (conversion_id) GROUP BY 1
