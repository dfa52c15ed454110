SELECT 'clean_users' AS view_name, count(*) AS raw_rows,
       (SELECT count(*) FROM clean_users) AS clean_rows
FROM app_users
UNION ALL
SELECT 'clean_transactions', count(*), (SELECT count(*) FROM clean_transactions)
FROM p2p_transactions
UNION ALL
SELECT 'clean_app_events', count(*), (SELECT count(*) FROM clean_app_events) FROM app_events
