WITH senders AS (
    SELECT sender_user_id AS user_id, count(*) AS sent, min(created_at) AS first_sent_at
    FROM payments GROUP BY ALL
)
SELECT country, count(*) AS user_count, count(sent) AS adopters,
       adopters / user_count AS adoption_rate, coalesce(sum(sent), 0)::BIGINT AS payment_count,
       median(date_diff('second', signup_at, first_sent_at)) AS median_seconds_to_first
FROM clean_users LEFT JOIN senders USING (user_id)
GROUP BY country
