WITH entries AS (
    SELECT transaction_id, unnest(['sender', 'receiver']) AS role,
           unnest([sender_user_id, receiver_user_id]) AS user_id, currency, created_at,
           unnest([-amount, amount])::VARCHAR::DECIMAL(38, 8) AS delta
    FROM payments
)
SELECT *, sum(delta) OVER (
    PARTITION BY user_id, currency ORDER BY created_at, transaction_id, role DESC) AS net_position
FROM entries
