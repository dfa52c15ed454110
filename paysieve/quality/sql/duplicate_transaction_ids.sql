SELECT transaction_id, count(*) AS row_count, count(DISTINCT t) AS distinct_rows,
       CASE WHEN distinct_rows = 1 THEN 'copy'
            WHEN count(DISTINCT [sender_user_id, receiver_user_id]) = 1 THEN 'retry'
            ELSE 'clash' END AS kind
FROM p2p_transactions t
GROUP BY transaction_id
HAVING count(transaction_id) > 1
