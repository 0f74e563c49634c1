-- uses: _web_base
SELECT page_view_id, domain_userid, domain_sessionid, page_url, page_view_start, page_view_end, time_engaged_in_s,
  max_scroll_pct, bounced, engaged, page_view_in_session_index FROM pv_idx
