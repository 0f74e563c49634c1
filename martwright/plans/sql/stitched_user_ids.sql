-- uses: _web_base
SELECT k.event_id, k.domain_userid, k.user_id, i.user_id AS stitched_user_id,
  coalesce(i.user_id, k.domain_userid) AS attributed_user_id
FROM kept k LEFT JOIN identity i ON i.domain_userid = k.domain_userid WHERE k.domain_userid IS NOT NULL
