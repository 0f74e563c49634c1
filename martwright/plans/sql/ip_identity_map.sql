-- uses: _web_base
, r AS (SELECT user_ipaddress, user_id, event_time,
    row_number() OVER (PARTITION BY user_ipaddress ORDER BY event_time DESC, event_id DESC) AS rn,
    count(DISTINCT user_id) OVER (PARTITION BY user_ipaddress) AS users
  FROM kept WHERE user_ipaddress IS NOT NULL AND user_id IS NOT NULL)
SELECT user_ipaddress, user_id, event_time AS mapped_at, CAST(users AS BIGINT) AS users FROM r WHERE rn = 1
