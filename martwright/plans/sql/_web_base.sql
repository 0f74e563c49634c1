-- Shared steps of the web statements: kept events, bot flags, clean events, page views, sessions, identity.
WITH firsts AS (SELECT event_id, min(collector_tstamp) AS t0, count(*) AS copies FROM web_events GROUP BY event_id),
at_first AS (SELECT DISTINCT e.* FROM web_events e JOIN firsts f ON e.event_id = f.event_id AND e.collector_tstamp = f.t0),
variants AS (SELECT event_id, count(*) AS n FROM at_first GROUP BY event_id),
dedup AS (SELECT f.event_id, f.copies, f.t0 AS first_collector_tstamp, v.n = 1 AS kept
          FROM firsts f JOIN variants v USING (event_id)),
kept AS (SELECT a.*, coalesce(a.derived_tstamp, a.collector_tstamp) AS event_time
         FROM at_first a JOIN variants v USING (event_id) WHERE v.n = 1),
kept_flag AS (SELECT k.*, coalesce(len(list_filter(['bot', 'crawl', 'slurp', 'spider', 'archiv', 'spinn', 'sniff',
    'seo', 'audit', 'survey', 'pingdom', 'worm', 'capture', 'browsershots', 'screenshots', 'analyz', 'index', 'thumb',
    'check', 'facebook', 'PingdomBot', 'PhantomJS', 'YandexBot', 'Twitterbot', 'a_archiver', 'facebookexternalhit',
    'Bingbot', 'BingPreview', 'Googlebot', 'Baiduspider', '360Spider', '360User-agent', 'semalt'],
    lambda x: contains(k.useragent, x))) > 0, false) AS is_bot FROM kept k),
non_bot AS (SELECT * FROM kept_flag WHERE NOT is_bot),
links AS (SELECT root_id, min(page_view_id) AS page_view_id FROM web_page_context WHERE page_view_id IS NOT NULL
          GROUP BY root_id HAVING count(DISTINCT page_view_id) = 1),
clean AS (SELECT k.*, l.page_view_id FROM non_bot k JOIN links l ON l.root_id = k.event_id),
firstev AS (SELECT * FROM (SELECT c.*, row_number() OVER (PARTITION BY page_view_id ORDER BY event_time, event_id) AS rn
            FROM clean c) WHERE rn = 1),
pvm AS (SELECT page_view_id, min(event_time) AS page_view_start, max(event_time) AS page_view_end,
    CAST(10 * count(DISTINCT CASE WHEN event_name = 'page_ping' THEN floor(epoch(event_time) / 10) END) AS BIGINT) AS time_engaged_in_s,
    max(CASE WHEN event_name = 'page_ping' AND pp_yoffset_max IS NOT NULL AND br_viewheight IS NOT NULL
             AND doc_height IS NOT NULL AND doc_height <> 0
        THEN least(greatest(100.0 * (pp_yoffset_max + br_viewheight) / doc_height, 0.0), 100.0) END) AS max_scroll_pct
  FROM clean GROUP BY page_view_id),
pv_all AS (SELECT m.*, m.time_engaged_in_s = 0 AS bounced, m.time_engaged_in_s >= 30 AS engaged,
    f.domain_userid, f.domain_sessionid, f.page_url, f.page_urlhost, f.page_urlpath, f.page_referrer, f.refr_urlscheme,
    f.refr_urlhost, f.refr_urlport, f.refr_urlpath, f.refr_urlquery, f.refr_urlfragment, f.refr_medium, f.refr_source,
    f.refr_term, f.mkt_medium, f.mkt_source, f.mkt_term, f.mkt_content, f.mkt_campaign, f.mkt_clickid, f.mkt_network,
    f.os_timezone
  FROM pvm m JOIN firstev f USING (page_view_id)),
pv_idx AS (SELECT p.*, CASE WHEN domain_sessionid IS NOT NULL THEN CAST(row_number() OVER (
    PARTITION BY domain_sessionid ORDER BY page_view_start, page_view_id) AS INTEGER) END AS page_view_in_session_index
  FROM pv_all p),
sess_agg AS (SELECT domain_sessionid, min(page_view_start) AS session_start, max(page_view_end) AS session_end,
    CAST(count(*) AS BIGINT) AS page_views, CAST(sum(time_engaged_in_s) AS BIGINT) AS time_engaged_in_s,
    CAST(count(*) FILTER (WHERE engaged) AS BIGINT) AS engaged_page_views,
    CAST(count(*) FILTER (WHERE bounced) AS BIGINT) AS bounced_page_views
  FROM pv_idx WHERE domain_sessionid IS NOT NULL GROUP BY domain_sessionid),
sessions_full AS (SELECT a.*,
    coalesce((a.page_views > 2 AND a.time_engaged_in_s > 59) OR a.engaged_page_views > 0, false) AS user_engaged,
    (a.page_views = 1 AND a.bounced_page_views = 1) AS user_bounced,
    l.domain_userid, l.page_url AS landing_page_url,
    CASE WHEN l.refr_medium IS NULL THEN 'direct' WHEN l.refr_medium = 'unknown' THEN 'other' ELSE l.refr_medium END AS referer_medium,
    l.refr_urlhost AS referer_url_host, l.mkt_campaign AS marketing_campaign, l.page_referrer, l.refr_urlscheme,
    l.refr_urlport, l.refr_urlpath, l.refr_urlquery, l.refr_urlfragment, l.refr_source, l.refr_term, l.mkt_medium,
    l.mkt_source, l.mkt_term, l.mkt_content, l.mkt_clickid, l.mkt_network, l.os_timezone
  FROM sess_agg a JOIN pv_idx l ON l.domain_sessionid = a.domain_sessionid AND l.page_view_in_session_index = 1),
identity AS (SELECT domain_userid, user_id, event_time AS mapped_at FROM (
    SELECT k.*, row_number() OVER (PARTITION BY domain_userid ORDER BY event_time DESC, event_id DESC) AS rn
    FROM kept k WHERE domain_userid IS NOT NULL AND user_id IS NOT NULL) WHERE rn = 1),
channel_sessions AS (SELECT s.*,
    CAST(timezone(coalesce(s.os_timezone, 'UTC'), s.session_start AT TIME ZONE 'UTC') AS DATE) AS local_date,
    CASE WHEN s.domain_userid IS NOT NULL THEN coalesce(i.user_id, s.domain_userid) END AS attributed_user_id
  FROM sessions_full s LEFT JOIN identity i ON i.domain_userid = s.domain_userid),
session_channel AS (SELECT domain_sessionid, referer_url_host, CASE referer_url_host
    WHEN 'search.findly.example' THEN 'Search' WHEN 'www.lookup.test' THEN 'Search'
    WHEN 'social.chirp.example' THEN 'Social' WHEN 'm.friendlink.example' THEN 'Social'
    WHEN 'mail.postbox.example' THEN 'Email' ELSE referer_medium END AS channel FROM sessions_full),
conv AS (SELECT c.event_id AS conversion_id, c.event_time AS converted_at,
    CASE WHEN c.domain_userid IS NOT NULL THEN coalesce(i.user_id, c.domain_userid) END AS usr
  FROM clean c LEFT JOIN identity i ON i.domain_userid = c.domain_userid WHERE c.event_name = 'transaction'),
touch AS (SELECT s.domain_sessionid, s.session_start, sc.channel,
    CASE WHEN s.domain_userid IS NOT NULL THEN coalesce(i.user_id, s.domain_userid) END AS usr
  FROM sessions_full s JOIN session_channel sc USING (domain_sessionid)
  LEFT JOIN identity i ON i.domain_userid = s.domain_userid),
assigned AS (SELECT * FROM (SELECT t.*, c.conversion_id, c.converted_at, row_number() OVER (
    PARTITION BY t.domain_sessionid ORDER BY c.converted_at, c.conversion_id DESC) AS rn
  FROM touch t JOIN conv c ON c.usr = t.usr AND c.converted_at >= t.session_start) WHERE rn = 1)
