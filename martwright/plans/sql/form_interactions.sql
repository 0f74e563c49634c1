-- uses: _web_base
, f AS (SELECT *, CASE WHEN json_valid(unstruct_event) THEN json_extract_string(unstruct_event, '$.data.formId') END AS form_id
        FROM non_bot WHERE event_name IN ('change_form', 'submit_form'))
SELECT form_id, CAST(count(*) FILTER (WHERE event_name = 'change_form') AS BIGINT) AS changes,
  CAST(count(*) FILTER (WHERE event_name = 'submit_form') AS BIGINT) AS submissions,
  CAST(count(DISTINCT domain_sessionid) AS BIGINT) AS sessions_touched,
  CAST(count(DISTINCT domain_sessionid) FILTER (WHERE event_name = 'submit_form') AS BIGINT) AS sessions_submitted,
  CASE WHEN count(DISTINCT domain_sessionid) > 0 THEN count(DISTINCT domain_sessionid) FILTER (WHERE event_name = 'submit_form')
       * 1.0 / count(DISTINCT domain_sessionid) END AS submit_rate
FROM f GROUP BY form_id
