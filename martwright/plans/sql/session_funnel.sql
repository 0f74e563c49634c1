-- uses: _web_base
, flags AS (SELECT domain_sessionid, bool_or(event_name = 'page_view') AS pv, bool_or(event_name = 'change_form') AS fc,
    bool_or(event_name = 'submit_form') AS fs, bool_or(event_name = 'transaction') AS tr
  FROM clean WHERE domain_sessionid IS NOT NULL GROUP BY domain_sessionid)
SELECT CAST(timezone(coalesce(s.os_timezone, 'UTC'), s.session_start AT TIME ZONE 'UTC') AS DATE) AS local_date,
  s.landing_page_url, CAST(count(*) AS BIGINT) AS sessions,
  CAST(count(*) FILTER (WHERE f.pv) AS BIGINT) AS page_view_sessions,
  CAST(count(*) FILTER (WHERE f.fc) AS BIGINT) AS form_change_sessions,
  CAST(count(*) FILTER (WHERE f.fs) AS BIGINT) AS form_submit_sessions,
  CAST(count(*) FILTER (WHERE f.tr) AS BIGINT) AS transaction_sessions,
  count(*) FILTER (WHERE f.tr) * 1.0 / count(*) AS conversion_rate
FROM sessions_full s LEFT JOIN flags f USING (domain_sessionid)
GROUP BY 1, 2
