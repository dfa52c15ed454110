WITH senders AS (
    SELECT country, currency, sender_user_id AS user_id,
           sum(amount::VARCHAR::DECIMAL(38, 8)) AS volume, count(*) AS payment_count
    FROM payments GROUP BY ALL
)
SELECT country, currency,
       (row_number() OVER (PARTITION BY country, currency ORDER BY volume DESC, user_id))::INTEGER
           AS place,
       user_id, volume, payment_count
FROM senders
QUALIFY place <= 10
