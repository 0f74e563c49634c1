-- uses: _web_base
, steps AS (SELECT domain_sessionid, page_urlhost AS host, page_urlpath AS path,
    lead(page_view_id) OVER w IS NULL AS is_exit, lead(page_urlhost) OVER w AS next_host, lead(page_urlpath) OVER w AS next_path
  FROM pv_idx WHERE domain_sessionid IS NOT NULL
  WINDOW w AS (PARTITION BY domain_sessionid ORDER BY page_view_in_session_index)),
flows AS (SELECT host, path, is_exit, next_host, next_path, count(*) AS page_views, count(DISTINCT domain_sessionid) AS sessions
  FROM steps GROUP BY ALL)
SELECT *, page_views / sum(page_views) OVER (PARTITION BY host, path) AS share FROM flows
