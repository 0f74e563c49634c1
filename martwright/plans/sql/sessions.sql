-- uses: _web_base
SELECT domain_sessionid, domain_userid, session_start, session_end, page_views, time_engaged_in_s, engaged_page_views,
  bounced_page_views, user_engaged, user_bounced, landing_page_url, referer_medium, referer_url_host, marketing_campaign
FROM sessions_full
