WITH merged AS (
    SELECT DISTINCT ON (transaction_id) t.*
    FROM (FROM p2p_transactions UNION ALL FROM late_transactions) t
    JOIN app_users s ON s.user_id = sender_user_id AND s.signup_at <= created_at
    JOIN app_users r ON r.user_id = receiver_user_id AND r.signup_at <= created_at
    WHERE transaction_id IS NOT NULL AND amount IS NOT NULL
    ORDER BY list_position(['completed', 'pending', 'failed'], status) NULLS LAST, created_at DESC,
             amount DESC, sender_user_id, receiver_user_id, currency NULLS LAST, status NULLS LAST
)
SELECT merged.*,
       CASE WHEN earlier.transaction_id IS NULL THEN 'inserted'
            WHEN merged IS DISTINCT FROM earlier THEN 'updated'
            ELSE 'unchanged' END AS change
FROM merged LEFT JOIN clean_transactions earlier ON earlier.transaction_id = merged.transaction_id
