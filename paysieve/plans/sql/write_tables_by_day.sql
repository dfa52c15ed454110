SELECT table_name, ts::DATE AS day, count(*) AS row_count,
       count(DISTINCT user_id) AS distinct_users, min(ts) AS first_ts, max(ts) AS last_ts
FROM (
    SELECT 'app_events' AS table_name, event_ts AS ts, user_id FROM app_events
    UNION ALL SELECT 'transactions', created_at, sender_user_id FROM p2p_transactions
)
GROUP BY ALL
