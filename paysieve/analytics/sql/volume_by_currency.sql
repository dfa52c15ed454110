SELECT currency, fsum(amount) AS total_volume_transacted, count(*) AS completed_txn_count
FROM payments GROUP BY ALL ORDER BY 2 DESC
