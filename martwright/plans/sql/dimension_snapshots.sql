-- Rows written per dimension snapshot: every source row, unchanged.
SELECT 'dim_country' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_country
UNION ALL SELECT 'dim_merchant', count(*) FROM dim_merchant
UNION ALL SELECT 'dim_opportunity', count(*) FROM dim_opportunity
UNION ALL SELECT 'dim_user', count(*) FROM dim_user
