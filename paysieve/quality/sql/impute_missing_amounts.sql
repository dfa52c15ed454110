SELECT transaction_id, sender_user_id, currency, coalesce(own, general) AS imputed_amount,
       CASE WHEN own IS NOT NULL THEN 'sender'
            WHEN general IS NOT NULL THEN 'currency'
            ELSE 'none' END AS basis
FROM p2p_transactions
LEFT JOIN (SELECT sender_user_id, currency, median(amount) AS own FROM payments GROUP BY ALL)
    USING (sender_user_id, currency)
LEFT JOIN (SELECT currency, median(amount) AS general FROM payments GROUP BY ALL) USING (currency)
WHERE amount IS NULL
