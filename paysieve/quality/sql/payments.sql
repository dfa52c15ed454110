-- Completed clean transactions, with the sender's country.
SELECT t.*, u.country
FROM clean_transactions t JOIN app_users u ON u.user_id = t.sender_user_id
WHERE t.status = 'completed'
