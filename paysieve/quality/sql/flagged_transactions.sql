SELECT *, count(transaction_id) OVER (PARTITION BY transaction_id) > 1 AS duplicate_id,
       amount IS NULL AS missing_amount
FROM p2p_transactions
QUALIFY duplicate_id OR missing_amount
