WITH signups AS (
    SELECT 'before' AS state, user_id, signup_at FROM app_users
    UNION ALL
    SELECT 'after', user_id, coalesce(l.signup_at, u.signup_at)
    FROM app_users u FULL JOIN late_users l USING (user_id)
),
facts AS (
    SELECT state, event_ts::DATE AS day, user_id, NULL AS transaction_id
    FROM app_events JOIN signups USING (user_id)
    WHERE signup_at IS NOT NULL AND event_type IS NOT NULL
      AND date_trunc('month', event_ts) = (FROM event_month)
    UNION ALL
    SELECT s.state, max(created_at)::DATE, NULL, transaction_id
    FROM p2p_transactions
    JOIN signups s ON s.user_id = sender_user_id AND s.signup_at <= created_at
    JOIN signups r ON r.user_id = receiver_user_id AND r.signup_at <= created_at
        AND r.state = s.state
    WHERE status = 'completed' AND transaction_id IS NOT NULL AND amount IS NOT NULL
    GROUP BY s.state, transaction_id
)
SELECT day,
       count(DISTINCT user_id) FILTER (state = 'before') AS dau_before,
       count(DISTINCT user_id) FILTER (state = 'after') AS dau_after,
       count(transaction_id) FILTER (state = 'before') AS payments_before,
       count(transaction_id) FILTER (state = 'after') AS payments_after
FROM facts
GROUP BY day
