SELECT DISTINCT ON (transaction_id) * EXCLUDE (status_place)
FROM valid_transactions
ORDER BY status_place NULLS LAST, created_at DESC, amount DESC,
         sender_user_id, receiver_user_id, currency NULLS LAST, status NULLS LAST
