WITH mentions (user_id, role, ts) AS (
    SELECT sender_user_id, 'sender', created_at FROM p2p_transactions
    UNION ALL SELECT receiver_user_id, 'receiver', created_at FROM p2p_transactions
    UNION ALL SELECT user_id, 'event', event_ts FROM app_events
)
SELECT user_id, count(*) FILTER (role = 'sender') AS sender_rows,
       count(*) FILTER (role = 'receiver') AS receiver_rows,
       count(*) FILTER (role = 'event') AS event_rows,
       min(ts) AS first_seen_at, max(ts) AS last_seen_at,
       user_id IN (SELECT user_id FROM late_users) AS arrived_late
FROM mentions ANTI JOIN app_users USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY user_id
