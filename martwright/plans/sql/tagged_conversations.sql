-- Support conversations with at least one tag exactly 'portfolio-interest'.
SELECT c.id, c.email, c.created_at FROM support_conversations c
WHERE EXISTS (SELECT 1 FROM conversation_tags t WHERE t.conversation_id = c.id AND t.tag = 'portfolio-interest')
