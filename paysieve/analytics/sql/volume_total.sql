SELECT fsum(amount) AS total_volume_transacted_all_currencies, count(*) AS completed_txn_count
FROM payments
