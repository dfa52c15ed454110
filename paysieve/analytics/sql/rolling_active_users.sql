WITH days AS (
    SELECT unnest(generate_series(first_day, last_day(first_day), INTERVAL 1 DAY))::DATE AS day
    FROM event_month
),
visits AS (
    SELECT DISTINCT user_id, event_ts::DATE AS seen,
           min(event_ts::DATE) OVER (PARTITION BY user_id) AS first_seen
    FROM clean_app_events
)
SELECT day, count(DISTINCT user_id) FILTER (seen = day) AS dau,
       count(DISTINCT user_id) FILTER (seen > day - 7) AS wau,
       count(DISTINCT user_id) AS month_to_date_users,
       count(DISTINCT user_id) FILTER (first_seen = day) AS first_seen_users,
       dau / nullif(wau, 0) AS stickiness
FROM days LEFT JOIN visits ON seen <= day
GROUP BY day
