WITH records (table_name, fields) AS (
    SELECT 'users', [user_id::VARCHAR, first_name, last_name, email, country, signup_at::VARCHAR]
    FROM app_users
    UNION ALL
    SELECT 'transactions', [transaction_id, sender_user_id::VARCHAR, receiver_user_id::VARCHAR,
        amount::VARCHAR::DECIMAL(38, 2)::VARCHAR, currency, status, created_at::VARCHAR]
    FROM p2p_transactions
    UNION ALL
    SELECT 'app_events', [event_id, user_id::VARCHAR, event_type, event_ts::VARCHAR, session_id,
        page, button_id, device, os, ip]
    FROM app_events
)
SELECT table_name, [coalesce(field, '') FOR field IN fields] AS fields FROM records
