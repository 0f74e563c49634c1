-- uses: _web_base
SELECT k.event_id, l.page_view_id, k.event_name, k.event_time FROM kept k JOIN links l ON l.root_id = k.event_id
