WITH month AS (SELECT date_trunc('month', min(created_at)) AS start FROM clean_transactions),
dates AS (
    SELECT unnest(coalesce(range(start, start + INTERVAL 1 MONTH, INTERVAL 1 DAY), [NULL]))::DATE
        AS date
    FROM month
)
SELECT date, count(DISTINCT user_id) AS dau
FROM dates LEFT JOIN clean_app_events ON event_ts::DATE = date
GROUP BY ALL
