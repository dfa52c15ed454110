WITH RECURSIVE flagged AS (
    SELECT sender_user_id AS user_id FROM signed_transactions WHERE created_at < sender_signup_at
),
reached (user_id, reached_at) AS (
    SELECT user_id, '-infinity'::TIMESTAMP FROM flagged
    UNION
    SELECT receiver_user_id, created_at
    FROM reached JOIN payments ON sender_user_id = user_id AND created_at >= reached_at
)
SELECT user_id, min(reached_at) AS first_reached_at
FROM reached ANTI JOIN flagged USING (user_id)
GROUP BY user_id
