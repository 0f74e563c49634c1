-- uses: _web_base
SELECT page_view_id, domain_userid, page_view_start,
  CAST(floor(epoch(page_view_start)) - floor(epoch(lag(page_view_start) OVER (
    PARTITION BY domain_userid ORDER BY page_view_start, page_view_id))) AS BIGINT) AS time_between_page_views_in_s
FROM pv_idx WHERE domain_userid IS NOT NULL
