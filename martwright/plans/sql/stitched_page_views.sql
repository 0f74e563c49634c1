-- uses: _web_base
SELECT p.page_view_id, p.domain_userid, p.page_view_start, i.user_id, coalesce(i.user_id, p.domain_userid) AS attributed_user_id
FROM pv_idx p LEFT JOIN identity i ON i.domain_userid = p.domain_userid WHERE p.domain_userid IS NOT NULL
