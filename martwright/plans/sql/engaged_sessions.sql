-- uses: _web_base
SELECT domain_sessionid, page_views, time_engaged_in_s, engaged_page_views, user_engaged FROM sessions_full
