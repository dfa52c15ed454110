WITH sent AS (
    SELECT sender_user_id AS user_id, count(*) AS n, min(created_at) AS first_at,
           max(created_at) AS last_at
    FROM payments GROUP BY ALL
),
received AS (SELECT receiver_user_id AS user_id, count(*) AS n FROM payments GROUP BY ALL),
others AS (
    SELECT user_id, count(DISTINCT other) FILTER (other <> user_id) AS n
    FROM (SELECT unnest([sender_user_id, receiver_user_id]) AS user_id,
                 unnest([receiver_user_id, sender_user_id]) AS other FROM payments)
    GROUP BY user_id
),
seen AS (
    SELECT user_id, count(*) AS n, count(DISTINCT event_ts::DATE) AS days, max(event_ts) AS last_at
    FROM clean_app_events GROUP BY ALL
)
SELECT user_id, country, coalesce(sent.n, 0) AS sent_count,
       coalesce(received.n, 0) AS received_count, coalesce(others.n, 0) AS counterparties,
       sent.first_at AS first_sent_at, coalesce(seen.n, 0) AS event_count,
       coalesce(seen.days, 0) AS active_days, greatest(sent.last_at, seen.last_at) AS last_seen_at
FROM clean_users
LEFT JOIN sent USING (user_id)
LEFT JOIN received USING (user_id)
LEFT JOIN others USING (user_id)
LEFT JOIN seen USING (user_id)
