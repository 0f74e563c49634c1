-- Form sign-ups (epoch milliseconds) and exactly-tagged support conversations, unmerged.
SELECT 'form' AS source, email, TIMESTAMP '1970-01-01 00:00:00' + to_milliseconds(portfolio_interest) AS expressed_interest_at
FROM crm_contacts WHERE portfolio_interest IS NOT NULL
UNION ALL
SELECT 'support', c.email, c.created_at FROM support_conversations c
WHERE EXISTS (SELECT 1 FROM conversation_tags t WHERE t.conversation_id = c.id AND t.tag = 'portfolio-interest')
