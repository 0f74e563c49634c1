-- Earliest interest signal per email as stored.
WITH s AS (
  SELECT email, TIMESTAMP '1970-01-01 00:00:00' + to_milliseconds(portfolio_interest) AS t
  FROM crm_contacts WHERE portfolio_interest IS NOT NULL
  UNION ALL
  SELECT c.email, c.created_at FROM support_conversations c
  WHERE EXISTS (SELECT 1 FROM conversation_tags t WHERE t.conversation_id = c.id AND t.tag = 'portfolio-interest')
)
SELECT email, min(t) AS expressed_interest_at FROM s GROUP BY email
