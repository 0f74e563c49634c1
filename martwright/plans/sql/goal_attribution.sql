-- uses: _web_base
, goal_conv AS (SELECT c.event_name AS goal, c.event_id AS conversion_id, c.event_time AS converted_at,
    CASE WHEN c.domain_userid IS NOT NULL THEN coalesce(i.user_id, c.domain_userid) END AS usr
  FROM clean c LEFT JOIN identity i USING (domain_userid) WHERE c.event_name IN ('transaction', 'submit_form', 'social_interaction')),
goal_touch AS (SELECT * FROM (SELECT t.*, c.goal, c.conversion_id, c.converted_at, row_number() OVER (
    PARTITION BY c.goal, t.domain_sessionid ORDER BY c.converted_at, c.conversion_id DESC) AS rn
  FROM touch t JOIN goal_conv c ON c.usr = t.usr AND c.converted_at >= t.session_start) WHERE rn = 1),
credits AS (SELECT c.goal, c.conversion_id, coalesce(a.channel, 'direct') AS channel, a.domain_sessionid,
    row_number() OVER (PARTITION BY c.conversion_id ORDER BY a.session_start, a.domain_sessionid) AS up,
    row_number() OVER (PARTITION BY c.conversion_id ORDER BY a.session_start DESC, a.domain_sessionid DESC) AS down,
    1.0 / count(*) OVER (PARTITION BY c.conversion_id) AS even,
    CASE WHEN a.session_start IS NULL THEN 1.0
      ELSE pow(2.0, -((epoch_us(c.converted_at) - epoch_us(a.session_start)) / 86400000000.0) / 7.0) END AS wt
  FROM goal_conv c LEFT JOIN goal_touch a ON a.conversion_id = c.conversion_id),
shares AS (SELECT *, wt / sum(wt) OVER (PARTITION BY conversion_id) AS decay FROM credits)
SELECT goal, channel, count(DISTINCT conversion_id) AS conversions, CAST(count(*) FILTER (WHERE up = 1) AS DOUBLE) AS first_touch,
  CAST(count(*) FILTER (WHERE down = 1) AS DOUBLE) AS last_touch, sum(even) AS linear, sum(decay) AS time_decay
FROM shares GROUP BY goal, channel
