SELECT 'users' AS table_name, count(*) AS row_count FROM app_users
UNION ALL SELECT 'transactions', count(*) FROM p2p_transactions
UNION ALL SELECT 'app_events', count(*) FROM app_events
