-- uses: _web_base
SELECT page_urlhost, page_urlpath,
  CASE WHEN json_valid(unstruct_event) THEN json_extract_string(unstruct_event, '$.data.targetUrl') END AS target_url,
  CAST(count(*) AS BIGINT) AS clicks, CAST(count(DISTINCT domain_userid) AS BIGINT) AS visitors
FROM non_bot WHERE event_name = 'link_click' GROUP BY ALL
