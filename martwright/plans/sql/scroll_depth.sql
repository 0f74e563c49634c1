-- uses: _web_base
SELECT page_view_id, CAST(count(*) AS BIGINT) AS pings,
  max(CASE WHEN pp_yoffset_max IS NOT NULL AND br_viewheight IS NOT NULL AND doc_height IS NOT NULL AND doc_height <> 0
      THEN least(greatest(100.0 * (pp_yoffset_max + br_viewheight) / doc_height, 0.0), 100.0) END) AS max_scroll_pct
FROM clean WHERE event_name = 'page_ping' GROUP BY page_view_id
