-- The first date of the month of the earliest raw transaction.
SELECT date_trunc('month', min(created_at))::DATE AS first_day FROM p2p_transactions
