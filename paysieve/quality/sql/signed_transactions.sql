-- Every raw transaction with its parties' signup times.
SELECT t.*, s.signup_at AS sender_signup_at, r.signup_at AS receiver_signup_at
FROM p2p_transactions t
LEFT JOIN app_users s ON s.user_id = t.sender_user_id
LEFT JOIN app_users r ON r.user_id = t.receiver_user_id
