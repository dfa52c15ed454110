SELECT * FROM signed_transactions
WHERE created_at < coalesce(sender_signup_at, 'infinity')
   OR created_at < coalesce(receiver_signup_at, 'infinity')
