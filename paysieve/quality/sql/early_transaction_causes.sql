WITH leads AS (
    SELECT unnest(['sender', 'receiver']) AS role,
           unnest([sender_user_id, receiver_user_id]) AS user_id,
           unnest([sender_signup_at, receiver_signup_at]) - created_at AS ahead
    FROM signed_transactions
)
SELECT role,
       CASE WHEN ahead <= INTERVAL 5 MINUTE THEN 'clock_skew'
            WHEN ahead <= INTERVAL 14 HOUR THEN 'time_zone'
            WHEN ahead <= INTERVAL 7 DAY THEN 'late_account_update'
            ELSE 'backfill' END AS likely_cause,
       count(*) AS row_count, count(DISTINCT user_id) AS user_count,
       avg(epoch(ahead)) AS mean_lead_seconds
FROM leads
WHERE ahead > INTERVAL 0 SECOND
GROUP BY ALL
