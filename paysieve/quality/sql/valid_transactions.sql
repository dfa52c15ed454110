-- Rows that pass the validity rule, with the place of their status among the known ones.
SELECT * EXCLUDE (sender_signup_at, receiver_signup_at),
       list_position(['completed', 'pending', 'failed'], status) AS status_place
FROM signed_transactions
WHERE transaction_id IS NOT NULL AND amount IS NOT NULL
  AND created_at >= sender_signup_at AND created_at >= receiver_signup_at
