-- uses: _web_base
SELECT event_id, is_bot FROM kept_flag
