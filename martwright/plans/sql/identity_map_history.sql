-- uses: _web_base
, daily AS (SELECT domain_userid, CAST(event_time AS DATE) AS day, max_by(user_id, (event_time, event_id)) AS user_id
  FROM kept WHERE domain_userid IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL),
starts AS (SELECT * FROM daily QUALIFY lag(user_id) OVER (PARTITION BY domain_userid ORDER BY day) IS DISTINCT FROM user_id)
SELECT domain_userid, day AS valid_from,
  CAST(lead(day) OVER (PARTITION BY domain_userid ORDER BY day) - 1 AS DATE) AS valid_to, user_id
FROM starts
