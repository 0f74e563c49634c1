-- uses: _web_base
SELECT local_date, mkt_source AS marketing_source, mkt_medium AS marketing_medium, marketing_campaign,
  CAST(count(*) AS BIGINT) AS sessions,
  CAST(count(DISTINCT domain_userid) AS BIGINT) AS users, CAST(count(DISTINCT attributed_user_id) AS BIGINT) AS attributed_users,
  CAST(count(*) FILTER (WHERE user_engaged) AS BIGINT) AS users_engaged,
  CAST(count(*) FILTER (WHERE user_bounced) AS BIGINT) AS users_bounced,
  CAST(sum(time_engaged_in_s) AS BIGINT) AS time_engaged_in_s, CAST(sum(engaged_page_views) AS BIGINT) AS engaged_page_views,
  CAST(sum(bounced_page_views) AS BIGINT) AS bounced_page_views
FROM channel_sessions WHERE marketing_campaign IS NOT NULL
GROUP BY ALL
