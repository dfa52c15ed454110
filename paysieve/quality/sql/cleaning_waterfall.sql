WITH lines (table_name, outcome) AS (
    SELECT 'users', unnest(['unknown_signup', 'kept'])
    UNION ALL SELECT 'transactions', unnest(
        ['missing_field', 'unknown_user', 'unknown_signup', 'before_signup', 'superseded', 'kept'])
    UNION ALL SELECT 'app_events', unnest(
        ['missing_field', 'unknown_user', 'unknown_signup', 'out_of_window', 'kept'])
),
outcomes (table_name, outcome) AS (
    SELECT 'users', if(signup_at IS NULL, 'unknown_signup', 'kept') FROM app_users
    UNION ALL SELECT 'transactions', reason FROM quarantine_transactions
    UNION ALL SELECT 'transactions', 'kept' FROM clean_transactions
    UNION ALL
    SELECT 'app_events',
           CASE WHEN user_id IS NULL OR event_type IS NULL OR event_ts IS NULL THEN 'missing_field'
                WHEN u.user_id IS NULL THEN 'unknown_user'
                WHEN signup_at IS NULL THEN 'unknown_signup'
                WHEN date_trunc('month', event_ts) = (FROM event_month) THEN 'kept'
                ELSE 'out_of_window' END
    FROM app_events LEFT JOIN app_users u USING (user_id)
)
SELECT table_name, outcome, count(outcomes.outcome) AS row_count
FROM lines LEFT JOIN outcomes USING (table_name, outcome)
GROUP BY ALL
