-- uses: _web_base
SELECT page_view_id, page_view_start, page_view_end, time_engaged_in_s FROM pvm
