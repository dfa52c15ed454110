SELECT *
FROM (
    SELECT transaction_id, unnest(['sender', 'receiver']) AS role,
           unnest([sender_user_id, receiver_user_id]) AS user_id
    FROM parsed_transactions
)
ANTI JOIN parsed_users USING (user_id)
WHERE user_id IS NOT NULL
