WITH verdicts (anomaly, day, bad) AS (
    SELECT 'transactions_missing_amount', created_at::DATE, amount IS NULL FROM p2p_transactions
    UNION ALL
    SELECT 'transactions_duplicate_transaction_id', created_at::DATE,
           count(transaction_id) OVER (PARTITION BY transaction_id) > 1
    FROM p2p_transactions
    UNION ALL
    SELECT 'transactions_before_signup_or_unknown_signup', created_at::DATE,
           created_at < coalesce(sender_signup_at, 'infinity')
               OR created_at < coalesce(receiver_signup_at, 'infinity')
    FROM signed_transactions
    UNION ALL
    SELECT 'app_events_missing_event_type', event_ts::DATE, missing_event_type FROM audited_events
    UNION ALL
    SELECT 'app_events_orphan_user_id', event_ts::DATE, orphan_user FROM audited_events
),
daily AS (
    SELECT anomaly, day, count(*) AS day_rows, count(*) FILTER (bad) AS bad_rows
    FROM verdicts GROUP BY ALL
)
SELECT *, bad_rows / day_rows AS bad_rate,
       day_rows >= 100
           AND bad_rows * sum(day_rows) OVER whole > 3 * day_rows * sum(bad_rows) OVER whole
           AS alert
FROM daily
WINDOW whole AS (PARTITION BY anomaly)
