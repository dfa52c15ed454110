SELECT favg(own_mean) AS avg_transaction_size_per_user, count(*) AS users_with_completed_txns
FROM (SELECT favg(amount) AS own_mean FROM payments GROUP BY sender_user_id)
