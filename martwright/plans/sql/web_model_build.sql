-- uses: _web_base
SELECT 'page_views' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM pv_idx
UNION ALL SELECT 'sessions', count(*) FROM sessions_full
UNION ALL SELECT 'web_users', count(DISTINCT domain_userid) FROM sessions_full
UNION ALL SELECT 'channels_daily', count(*) FROM (SELECT DISTINCT local_date, page_referrer, refr_urlscheme, referer_url_host,
  refr_urlport, refr_urlpath, refr_urlquery, refr_urlfragment, referer_medium, refr_source, refr_term, mkt_medium, mkt_source,
  mkt_term, mkt_content, marketing_campaign, mkt_clickid, mkt_network FROM channel_sessions)
