WITH ranked AS (
    SELECT *, coalesce(list_position(['failed', 'pending', 'completed'], status), 0) AS rank
    FROM p2p_transactions
), histories AS (
    SELECT first(status ORDER BY created_at NULLS LAST, rank, status NULLS FIRST) AS first_status,
           last(status ORDER BY created_at NULLS FIRST, rank, status NULLS FIRST) AS last_status,
           count(*) AS attempts, epoch(max(created_at) - min(created_at)) AS span
    FROM ranked
    GROUP BY transaction_id
    HAVING count(transaction_id) > 1
)
SELECT first_status, last_status, count(*) AS id_count, sum(attempts)::BIGINT AS row_count,
       avg(span) AS mean_span_seconds
FROM histories
GROUP BY ALL
