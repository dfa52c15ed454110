SELECT sender_user_id AS user_id, count(*) AS completed_txn_count,
       fsum(amount) AS total_sent_amount, favg(amount) AS avg_txn_size_user
FROM payments GROUP BY ALL
