SELECT s.country AS sender_country, r.country AS receiver_country, count(*) AS attempts,
       count(*) FILTER (status = 'completed') AS completed_count,
       count(*) FILTER (status = 'failed') AS failed_count,
       failed_count / attempts AS failure_rate,
       count(DISTINCT [sender_user_id, receiver_user_id]) AS user_pairs,
       attempts / sum(attempts) OVER (PARTITION BY s.country) AS share_of_sender_country
FROM clean_transactions
JOIN app_users s ON s.user_id = sender_user_id
JOIN app_users r ON r.user_id = receiver_user_id
GROUP BY s.country, r.country
