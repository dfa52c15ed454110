WITH spine AS (
    SELECT currency, unnest(generate_series(
        (SELECT min(created_at)::DATE FROM payments),
        (SELECT max(created_at)::DATE FROM payments),
        INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT currency FROM payments)
),
daily AS (
    SELECT s.currency, day, count(amount) AS payment_count, coalesce(fsum(amount), 0) AS volume
    FROM spine s
    LEFT JOIN payments p ON p.currency IS NOT DISTINCT FROM s.currency AND created_at::DATE = day
    GROUP BY ALL
)
SELECT *, avg(volume) OVER (by_day ROWS 6 PRECEDING) AS volume_7d_mean,
       sum(volume) OVER by_day AS cumulative_volume
FROM daily
WINDOW by_day AS (PARTITION BY currency ORDER BY day)
