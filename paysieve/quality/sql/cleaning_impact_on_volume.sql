WITH versions AS (
    SELECT 'raw' AS rule, currency, status, amount FROM p2p_transactions
    UNION ALL SELECT 'valid', currency, status, amount FROM valid_transactions
    UNION ALL SELECT 'status_first', currency, status, amount FROM clean_transactions
    UNION ALL (
        SELECT DISTINCT ON (transaction_id) 'latest_first', currency, status, amount
        FROM valid_transactions
        ORDER BY created_at DESC, status_place NULLS LAST, amount DESC,
                 sender_user_id, receiver_user_id, currency NULLS LAST, status NULLS LAST
    )
)
SELECT rule, currency, count(*) AS txn_count, fsum(amount) AS volume
FROM versions WHERE status = 'completed' GROUP BY ALL
