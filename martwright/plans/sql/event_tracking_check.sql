-- uses: _web_base
, payload AS (SELECT k.*, l.page_view_id, CASE WHEN json_valid(k.unstruct_event) THEN k.unstruct_event::JSON END AS j
  FROM kept k LEFT JOIN links l ON l.root_id = k.event_id),
fields AS (SELECT event_name, unnest([
    {'f': 'domain_userid', 'of': '', 'gone': domain_userid IS NULL},
    {'f': 'domain_sessionid', 'of': '', 'gone': domain_sessionid IS NULL},
    {'f': 'page_url', 'of': '', 'gone': page_url IS NULL},
    {'f': 'page_view_id', 'of': '', 'gone': page_view_id IS NULL},
    {'f': 'pp_yoffset_max', 'of': 'page_ping', 'gone': pp_yoffset_max IS NULL},
    {'f': 'targetUrl', 'of': 'link_click', 'gone': j ->> '$.data.targetUrl' IS NULL},
    {'f': 'formId', 'of': 'change_form', 'gone': j ->> '$.data.formId' IS NULL},
    {'f': 'formId', 'of': 'submit_form', 'gone': j ->> '$.data.formId' IS NULL},
    {'f': 'network', 'of': 'social_interaction', 'gone': j ->> '$.data.network' IS NULL},
    {'f': 'action', 'of': 'social_interaction', 'gone': j ->> '$.data.action' IS NULL},
    {'f': 'tr_orderid', 'of': 'transaction', 'gone': tr_orderid IS NULL},
    {'f': 'tr_total', 'of': 'transaction', 'gone': tr_total IS NULL}]) AS x FROM payload)
SELECT event_name, x.f AS field, count(*) AS events, count(*) FILTER (WHERE x.gone) AS missing
FROM fields WHERE x.of IN ('', event_name) GROUP BY event_name, x.f
