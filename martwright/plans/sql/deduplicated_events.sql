-- uses: _web_base
SELECT event_id, CAST(copies AS BIGINT) AS copies, first_collector_tstamp, kept FROM dedup
