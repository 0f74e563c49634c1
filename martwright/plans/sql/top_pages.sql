-- uses: _web_base
, pages AS (SELECT page_urlhost AS host, page_urlpath AS path, count(*) AS views FROM pv_idx GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY views DESC, host NULLS FIRST, path NULLS FIRST) AS INTEGER) AS rank, host, path,
  CAST(views AS BIGINT) AS views
FROM pages ORDER BY views DESC, host NULLS FIRST, path NULLS FIRST LIMIT 10
