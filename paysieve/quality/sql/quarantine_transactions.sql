SELECT t.*,
       CASE WHEN transaction_id IS NULL OR sender_user_id IS NULL OR receiver_user_id IS NULL
                 OR amount IS NULL OR created_at IS NULL THEN 'missing_field'
            WHEN s.user_id IS NULL OR r.user_id IS NULL THEN 'unknown_user'
            WHEN s.signup_at IS NULL OR r.signup_at IS NULL THEN 'unknown_signup'
            WHEN created_at < greatest(s.signup_at, r.signup_at) THEN 'before_signup'
            ELSE 'superseded' END AS reason
FROM (FROM p2p_transactions EXCEPT ALL FROM clean_transactions) t
LEFT JOIN app_users s ON s.user_id = t.sender_user_id
LEFT JOIN app_users r ON r.user_id = t.receiver_user_id
