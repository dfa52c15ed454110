SELECT transaction_id, lag(transaction_id) OVER alike AS previous_transaction_id,
       sender_user_id, receiver_user_id, amount, currency,
       date_diff('second', lag(created_at) OVER alike, created_at) AS gap_seconds
FROM payments
WINDOW alike AS (
    PARTITION BY sender_user_id, receiver_user_id, amount, currency
    ORDER BY created_at, transaction_id)
QUALIFY gap_seconds <= 60
