-- uses: _web_base
SELECT domain_sessionid, referer_url_host, channel FROM session_channel
