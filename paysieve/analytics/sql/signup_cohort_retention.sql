WITH member_days AS (
    SELECT user_id, signup_at::DATE AS signup_day,
           unnest(generate_series(0, last_day(signup_day) - signup_day))::INTEGER AS day_offset
    FROM app_users
    WHERE date_trunc('month', signup_at) = (FROM event_month)
)
SELECT signup_day, day_offset, count(DISTINCT m.user_id) AS cohort_size,
       count(DISTINCT e.user_id) AS active_users, active_users / cohort_size AS retention
FROM member_days m
LEFT JOIN clean_app_events e ON e.user_id = m.user_id AND event_ts::DATE = signup_day + day_offset
GROUP BY signup_day, day_offset
