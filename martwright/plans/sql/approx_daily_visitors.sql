-- uses: _web_base
SELECT CAST(event_time AS DATE) AS day, CAST(count(DISTINCT domain_userid) AS DOUBLE) AS visitors_estimate,
  CAST(count(*) AS BIGINT) AS events
FROM non_bot WHERE domain_userid IS NOT NULL GROUP BY 1
