-- uses: _web_base
, s AS (SELECT domain_userid,
    CASE WHEN json_valid(unstruct_event) THEN json_extract_string(unstruct_event, '$.data.network') END AS network,
    CASE WHEN json_valid(unstruct_event) THEN json_extract_string(unstruct_event, '$.data.action') END AS action,
    CASE WHEN json_valid(unstruct_event) THEN json_extract_string(unstruct_event, '$.data.target') END AS target
  FROM non_bot WHERE event_name = 'social_interaction')
SELECT network, action, target, CAST(count(*) AS BIGINT) AS interactions,
  CAST(count(DISTINCT domain_userid) AS BIGINT) AS visitors FROM s GROUP BY ALL
