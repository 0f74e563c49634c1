-- uses: _web_base
SELECT domain_userid, user_id, mapped_at FROM identity
